-- Reference result of revenue_growth_drivers, appended to the star_model.sql prelude.
sold AS (
    SELECT i.product_id, year(o.order_date) AS y, sum(line_total) AS r, coalesce(sum(quantity), 0) AS u
    FROM fact_order_items i JOIN fact_orders o ON i.order_id = o.order_id
    WHERE (o.order_status IS NULL OR o.order_status NOT IN ('Cancelled', 'Returned')) AND o.order_date IS NOT NULL
    GROUP BY 1, 2
),
years AS (SELECT unnest(generate_series(min(y) + 1, max(y))) AS y FROM sold),
compared AS (
    SELECT p.category, years.y, s.r AS r1, s.u AS u1, b.r AS r0, b.u AS u0,
           s.r IS NOT NULL AND b.r IS NOT NULL AS joint, coalesce(s.u > 0 AND b.u > 0, false) AS priced
    FROM years CROSS JOIN (SELECT DISTINCT product_id FROM sold) k
    LEFT JOIN sold s ON s.product_id = k.product_id AND s.y = years.y
    LEFT JOIN sold b ON b.product_id = k.product_id AND b.y = years.y - 1
    LEFT JOIN dim_products p ON p.product_id = k.product_id
    WHERE s.r IS NOT NULL OR b.r IS NOT NULL
),
effects AS (
    SELECT category, y, coalesce(sum(r1), 0) AS revenue, coalesce(sum(r0), 0) AS revenue_py,
           coalesce(sum(r0) FILTER (priced) * (sum(u1) FILTER (priced) / sum(u0) FILTER (priced) - 1), 0) AS volume,
           coalesce(sum(u1 * (CAST(r1 AS DOUBLE) / u1 - CAST(r0 AS DOUBLE) / u0)) FILTER (priced), 0)
               + coalesce(sum(r1 - r0) FILTER (joint AND NOT priced), 0) AS price,
           coalesce(sum(r1 - r0) FILTER (joint), 0) AS change,
           coalesce(sum(r1) FILTER (r0 IS NULL), 0) AS fresh, coalesce(-sum(r0) FILTER (r1 IS NULL), 0) AS gone
    FROM compared GROUP BY 1, 2
)
SELECT category, CAST(y AS INTEGER) AS year, CAST(revenue AS DECIMAL(28,2)) AS revenue, CAST(revenue_py AS DECIMAL(28,2)) AS revenue_py,
       round(CAST(volume AS DOUBLE), 4) AS volume_effect, round(price, 4) AS price_effect,
       round(change - price - volume, 4) AS mix_effect,
       CAST(fresh AS DECIMAL(28,2)) AS new_products, CAST(gone AS DECIMAL(28,2)) AS dropped_products
FROM effects
