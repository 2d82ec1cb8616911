-- Reference result of revenue_3m_avg, appended to the star_model.sql prelude.
live AS (SELECT * FROM fact_orders WHERE order_status IS NULL OR order_status <> 'Cancelled'),
daily AS (SELECT order_date, sum(order_total) AS rev FROM live GROUP BY 1),
windowed AS (
    SELECT m.month_start, sum(d.rev) AS revenue_3m, count(d.order_date) AS days
    FROM calendar_months m
    LEFT JOIN daily d ON d.order_date >= CAST(m.month_start - INTERVAL 2 MONTH AS DATE)
                     AND d.order_date < CAST(m.month_start + INTERVAL 1 MONTH AS DATE)
    GROUP BY 1
)
SELECT month_start, CAST(revenue_3m AS DECIMAL(28,2)) AS revenue_3m,
       CAST(CASE WHEN days > 0 THEN days END AS BIGINT) AS active_days,
       CASE WHEN days > 0 THEN CAST(revenue_3m AS DOUBLE) / days END AS revenue_3m_avg
FROM windowed
