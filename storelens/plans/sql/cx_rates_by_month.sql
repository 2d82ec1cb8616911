-- Reference result of cx_rates_by_month, appended to the star_model.sql prelude.
monthly AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, count(*) AS n,
           count(*) FILTER (WHERE order_status = 'Cancelled') AS c, count(*) FILTER (WHERE order_status = 'Returned') AS r
    FROM fact_orders GROUP BY 1
),
rates AS (
    SELECT month_start, n,
           CASE WHEN c > 0 THEN CAST(c AS DOUBLE) / n END AS cr,
           CASE WHEN r > 0 THEN CAST(r AS DOUBLE) / n END AS rr
    FROM monthly
),
combined AS (
    SELECT *, CASE WHEN cr IS NULL AND rr IS NULL THEN NULL ELSE coalesce(cr, 0) + coalesce(rr, 0) END AS crr FROM rates
),
grid AS (
    SELECT m.month_start, cur.n, cur.cr, cur.rr, cur.crr, prior.crr AS crr_py
    FROM calendar_months m
    LEFT JOIN combined cur ON cur.month_start = m.month_start
    LEFT JOIN combined prior ON prior.month_start = CAST(m.month_start - INTERVAL 12 MONTH AS DATE)
)
SELECT month_start, CAST(n AS BIGINT) AS total_orders, cr AS cancellation_rate, rr AS return_rate,
       crr AS cancel_return_rate, crr_py AS cancel_return_rate_py
FROM grid WHERE n IS NOT NULL OR cr IS NOT NULL OR rr IS NOT NULL OR crr IS NOT NULL OR crr_py IS NOT NULL
