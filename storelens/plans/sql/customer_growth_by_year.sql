-- Reference result of customer_growth_by_year, appended to the star_model.sql prelude.
live AS (SELECT * FROM fact_orders WHERE order_status IS NULL OR order_status <> 'Cancelled'),
mapped AS (
    SELECT c.customer_id, year(o.order_date) AS year, sum(o.order_total) AS rev
    FROM live o LEFT JOIN dim_customers c ON o.customer_id = c.customer_id GROUP BY 1, 2
),
keys AS (SELECT DISTINCT customer_id FROM mapped),
grid AS (
    SELECT k.customer_id, y.year, cur.rev, prior.rev AS rev_py
    FROM keys k CROSS JOIN calendar_years y
    LEFT JOIN mapped cur ON cur.customer_id IS NOT DISTINCT FROM k.customer_id AND cur.year = y.year
    LEFT JOIN mapped prior ON prior.customer_id IS NOT DISTINCT FROM k.customer_id AND prior.year = y.year - 1
)
SELECT customer_id, CAST(year AS INTEGER) AS year, CAST(rev AS DECIMAL(28,2)) AS revenue,
       CAST(rev_py AS DECIMAL(28,2)) AS revenue_py,
       CASE WHEN rev_py <> 0 THEN CAST(coalesce(rev, 0) - rev_py AS DOUBLE) / CAST(rev_py AS DOUBLE) END AS growth_pct
FROM grid WHERE rev IS NOT NULL OR rev_py IS NOT NULL
