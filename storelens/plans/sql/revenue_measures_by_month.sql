-- Reference result of revenue_measures_by_month, appended to the star_model.sql prelude.
live AS (SELECT * FROM fact_orders WHERE order_status IS NULL OR order_status <> 'Cancelled'),
monthly AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, sum(order_total) AS rev, count(DISTINCT order_id) AS n
    FROM live GROUP BY 1
),
grid AS (
    SELECT m.month_start, cur.rev, cur.n, prior.rev AS rev_py
    FROM calendar_months m
    LEFT JOIN monthly cur ON cur.month_start = m.month_start
    LEFT JOIN monthly prior ON prior.month_start = CAST(m.month_start - INTERVAL 12 MONTH AS DATE)
)
SELECT month_start, CAST(rev AS DECIMAL(28,2)) AS total_revenue, CAST(n AS BIGINT) AS total_orders,
       CAST(rev AS DOUBLE) / n AS aov, CAST(rev_py AS DECIMAL(28,2)) AS revenue_py,
       CASE WHEN rev_py <> 0 THEN CAST(coalesce(rev, 0) - rev_py AS DOUBLE) / CAST(rev_py AS DOUBLE) END AS revenue_yoy_pct
FROM grid WHERE rev IS NOT NULL OR rev_py IS NOT NULL
