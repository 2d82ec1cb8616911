-- Reference result of cohort_retention_value, appended to the star_model.sql prelude.
live AS (
    SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month_start, order_total
    FROM fact_orders WHERE order_status <> 'Cancelled' AND customer_id <> 'UNKNOWN'
),
firsts AS (SELECT customer_id, min(month_start) AS cohort FROM live GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS customers FROM firsts GROUP BY 1),
grid AS (
    SELECT cohort, customers, CAST(unnest(generate_series(CAST(cohort AS TIMESTAMP), CAST((SELECT max(month_start) FROM live) AS TIMESTAMP),
                                                          INTERVAL 1 MONTH)) AS DATE) AS month_start FROM sizes
),
spent AS (
    SELECT f.cohort, l.month_start, count(DISTINCT l.customer_id) AS active, sum(l.order_total) AS revenue
    FROM live l JOIN firsts f ON l.customer_id = f.customer_id GROUP BY 1, 2
)
SELECT strftime(g.cohort, '%Y-%m') AS cohort_month, CAST(date_diff('month', g.cohort, g.month_start) AS INTEGER) AS months_since, g.customers,
       coalesce(s.active, 0) AS active_customers, CAST(coalesce(s.active, 0) AS DOUBLE) / g.customers AS retention_rate,
       CAST(coalesce(s.revenue, 0) AS DECIMAL(28,2)) AS revenue,
       CAST(coalesce(sum(s.revenue) OVER (PARTITION BY g.cohort ORDER BY g.month_start), 0) AS DOUBLE) / g.customers AS value_per_customer
FROM grid g LEFT JOIN spent s ON s.cohort = g.cohort AND s.month_start = g.month_start
