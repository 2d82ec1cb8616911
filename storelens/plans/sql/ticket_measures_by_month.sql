-- Reference result of ticket_measures_by_month, appended to the star_model.sql prelude.
tickets AS (
    SELECT CAST(date_trunc('month', opened_date) AS DATE) AS month_start, count(*) AS n,
           CAST(sum(satisfaction_score) AS DOUBLE) / count(satisfaction_score) AS sat,
           CAST(sum(datediff('day', opened_date, resolved_date)) AS DOUBLE) / count(resolved_date) AS res
    FROM fact_support_tickets GROUP BY 1
),
orders AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, count(*) AS n FROM fact_orders GROUP BY 1),
grid AS (
    SELECT m.month_start, cur.n, prior.n AS n_py, cur.sat, prior.sat AS sat_py, cur.res, prior.res AS res_py, o.n AS orders
    FROM calendar_months m
    LEFT JOIN tickets cur ON cur.month_start = m.month_start
    LEFT JOIN tickets prior ON prior.month_start = CAST(m.month_start - INTERVAL 12 MONTH AS DATE)
    LEFT JOIN orders o ON o.month_start = m.month_start
),
vals AS (
    SELECT month_start, CAST(n AS BIGINT) AS total_tickets, CAST(n_py AS BIGINT) AS total_tickets_py,
           sat AS avg_satisfaction, sat_py AS avg_satisfaction_py, res AS avg_resolution_days, res_py AS avg_resolution_days_py,
           CASE WHEN orders <> 0 THEN CAST(n AS DOUBLE) / orders END AS ticket_rate
    FROM grid
)
SELECT * FROM vals
WHERE total_tickets IS NOT NULL OR total_tickets_py IS NOT NULL OR avg_satisfaction IS NOT NULL
   OR avg_satisfaction_py IS NOT NULL OR avg_resolution_days IS NOT NULL OR avg_resolution_days_py IS NOT NULL
   OR ticket_rate IS NOT NULL
