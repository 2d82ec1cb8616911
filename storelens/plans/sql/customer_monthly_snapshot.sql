-- Reference result of customer_monthly_snapshot, appended to the star_model.sql prelude.
live AS (
    SELECT o.customer_id, o.order_date, o.order_total FROM fact_orders o JOIN dim_customers c ON o.customer_id = c.customer_id
    WHERE o.order_status <> 'Cancelled' AND o.customer_id <> 'UNKNOWN'
),
latest AS (SELECT max(order_date) AS d FROM fact_orders),
grid AS (
    SELECT customer_id, last_day(CAST(unnest(generate_series(date_trunc('month', min(order_date)),
           date_trunc('month', (SELECT d FROM latest)), INTERVAL 1 MONTH)) AS DATE)) AS month_end
    FROM live GROUP BY 1
),
bought AS (
    SELECT g.customer_id, g.month_end, max(l.order_date) AS last_order, count(*) AS orders, sum(l.order_total) AS revenue
    FROM grid g JOIN live l ON l.customer_id = g.customer_id AND l.order_date <= g.month_end GROUP BY 1, 2
),
asked AS (
    SELECT g.customer_id, g.month_end, count(*) AS tickets,
           CAST(avg(t.satisfaction_score) FILTER (WHERE t.resolved_date <= g.month_end) AS DOUBLE) AS satisfaction
    FROM grid g JOIN fact_support_tickets t ON t.customer_id = g.customer_id AND t.opened_date <= g.month_end GROUP BY 1, 2
),
back AS (
    SELECT DISTINCT g.customer_id, g.month_end
    FROM grid g JOIN live l ON l.customer_id = g.customer_id AND l.order_date > g.month_end AND l.order_date <= g.month_end + 90
)
SELECT b.customer_id, b.month_end, CAST(b.month_end - b.last_order AS INTEGER) AS recency_days, b.orders,
       CAST(b.revenue AS DECIMAL(28,2)) AS revenue, coalesce(a.tickets, 0) AS tickets, a.satisfaction AS avg_satisfaction,
       CASE WHEN b.month_end + 90 <= (SELECT d FROM latest) THEN k.customer_id IS NULL END AS churned
FROM bought b
LEFT JOIN asked a ON a.customer_id = b.customer_id AND a.month_end = b.month_end
LEFT JOIN back k ON k.customer_id = b.customer_id AND k.month_end = b.month_end
