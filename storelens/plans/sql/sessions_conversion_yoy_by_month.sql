-- Reference result of sessions_conversion_yoy_by_month, appended to the star_model.sql prelude.
live AS (SELECT * FROM fact_orders WHERE order_status IS NULL OR order_status <> 'Cancelled'),
sessions AS (SELECT CAST(date_trunc('month', traffic_date) AS DATE) AS month_start, sum(sessions) AS n FROM fact_website_traffic GROUP BY 1),
orders AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, count(DISTINCT order_id) AS n FROM live GROUP BY 1),
grid AS (
    SELECT m.month_start, s.n AS s, sp.n AS s_py, o.n AS o, op.n AS o_py
    FROM calendar_months m
    LEFT JOIN sessions s ON s.month_start = m.month_start
    LEFT JOIN sessions sp ON sp.month_start = CAST(m.month_start - INTERVAL 12 MONTH AS DATE)
    LEFT JOIN orders o ON o.month_start = m.month_start
    LEFT JOIN orders op ON op.month_start = CAST(m.month_start - INTERVAL 12 MONTH AS DATE)
),
vals AS (
    SELECT month_start, CAST(s AS BIGINT) AS total_sessions, CAST(s_py AS BIGINT) AS total_sessions_py,
           CASE WHEN s <> 0 THEN CAST(o AS DOUBLE) / s END AS conversion_rate,
           CASE WHEN s_py <> 0 THEN CAST(o_py AS DOUBLE) / s_py END AS conversion_rate_py
    FROM grid
)
SELECT * FROM vals
WHERE total_sessions IS NOT NULL OR total_sessions_py IS NOT NULL OR conversion_rate IS NOT NULL OR conversion_rate_py IS NOT NULL
