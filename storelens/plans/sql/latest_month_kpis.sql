-- Reference result of latest_month_kpis, appended to the star_model.sql prelude.
live AS (SELECT * FROM fact_orders WHERE order_status IS NULL OR order_status <> 'Cancelled'),
monthly AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, sum(order_total) AS rev, count(DISTINCT order_id) AS n
    FROM live GROUP BY 1
)
SELECT month_start, CAST(rev AS DECIMAL(28,2)) AS total_revenue, CAST(n AS BIGINT) AS total_orders,
       CAST(rev AS DOUBLE) / n AS aov
FROM monthly ORDER BY month_start DESC LIMIT 1
