-- Reference result of category_spelling_map, appended to the star_model.sql prelude.
spellings AS (
    SELECT 'category' AS column_name, category AS raw_value, count(*) AS rows FROM raw_products WHERE category IS NOT NULL GROUP BY 2
    UNION ALL
    SELECT 'sub_category', sub_category, count(*) FROM raw_products WHERE sub_category IS NOT NULL GROUP BY 2
)
SELECT s.column_name, s.raw_value, CAST(s.rows AS BIGINT) AS rows,
       CASE s.column_name WHEN 'category' THEN cm.canonical ELSE sm.canonical END AS canonical
FROM spellings s
LEFT JOIN category_map cm ON s.column_name = 'category' AND lower(trim(s.raw_value)) = cm.fold
LEFT JOIN sub_category_map sm ON s.column_name = 'sub_category' AND lower(trim(s.raw_value)) = sm.fold
