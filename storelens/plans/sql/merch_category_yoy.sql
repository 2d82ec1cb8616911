-- Reference result of merch_category_yoy, appended to the star_model.sql prelude.
merch AS (
    SELECT i.*, o.order_date, p.category, p.cost_price, p.list_price, p.product_id AS dim_product_id
    FROM fact_order_items i
    LEFT JOIN fact_orders o ON i.order_id = o.order_id
    LEFT JOIN dim_products p ON i.product_id = p.product_id
    WHERE o.order_status IS NULL OR o.order_status NOT IN ('Cancelled', 'Returned')
),
per_cy AS (
    SELECT category, year(order_date) AS year, sum(line_total) AS rev, sum(quantity * cost_price) AS cost,
           sum(quantity * list_price) AS gross
    FROM merch WHERE order_date IS NOT NULL GROUP BY 1, 2
),
vals AS (
    SELECT *, CASE WHEN rev IS NULL AND cost IS NULL THEN NULL ELSE coalesce(rev, 0) - coalesce(cost, 0) END AS gp,
              CASE WHEN gross IS NULL AND rev IS NULL THEN NULL ELSE coalesce(gross, 0) - coalesce(rev, 0) END AS disc
    FROM per_cy
),
m AS (
    SELECT category, year, rev, gp,
           CASE WHEN rev <> 0 THEN CAST(gp AS DOUBLE) / CAST(rev AS DOUBLE) END AS margin,
           CASE WHEN gross <> 0 THEN CAST(disc AS DOUBLE) / CAST(gross AS DOUBLE) END AS dpct
    FROM vals
),
keys AS (SELECT DISTINCT category FROM m),
grid AS (
    SELECT k.category, y.year, cur.rev, prior.rev AS rev_py, cur.gp, prior.gp AS gp_py,
           cur.margin, prior.margin AS margin_py, cur.dpct, prior.dpct AS dpct_py
    FROM keys k CROSS JOIN calendar_years y
    LEFT JOIN m cur ON cur.category IS NOT DISTINCT FROM k.category AND cur.year = y.year
    LEFT JOIN m prior ON prior.category IS NOT DISTINCT FROM k.category AND prior.year = y.year - 1
)
SELECT category, CAST(year AS INTEGER) AS year, CAST(rev AS DECIMAL(28,2)) AS merch_revenue,
       CAST(rev_py AS DECIMAL(28,2)) AS revenue_py, CAST(gp AS DECIMAL(38,2)) AS gross_profit,
       CAST(gp_py AS DECIMAL(38,2)) AS gross_profit_py, margin AS margin_pct, margin_py AS margin_pct_py,
       dpct AS discount_pct, dpct_py AS discount_pct_py
FROM grid WHERE rev IS NOT NULL OR rev_py IS NOT NULL
