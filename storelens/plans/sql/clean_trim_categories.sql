-- Reference result of clean_trim_categories: products with category and sub-category trimmed.
SELECT * REPLACE (trim(category) AS category, trim(sub_category) AS sub_category) FROM raw_products
