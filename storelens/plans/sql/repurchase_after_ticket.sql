-- Reference result of repurchase_after_ticket, appended to the star_model.sql prelude.
problems AS (SELECT DISTINCT order_id, issue_type FROM fact_support_tickets),
followed AS (
    SELECT o.payment_method, t.issue_type, o.order_id, min(n.order_date) - any_value(o.order_date) AS wait, coalesce(sum(n.order_total), 0) AS revenue
    FROM fact_orders o
    LEFT JOIN problems t ON t.order_id = o.order_id
    LEFT JOIN fact_orders n ON n.customer_id = o.customer_id AND n.order_status <> 'Cancelled'
        AND n.order_date > o.order_date AND n.order_date <= o.order_date + 90
    WHERE o.customer_id <> 'UNKNOWN' AND o.order_date + 90 <= (SELECT max(order_date) FROM fact_orders)
    GROUP BY 1, 2, 3
)
SELECT payment_method, issue_type, count(*) AS orders, count(wait) AS bought_again, count(wait) / count(*) AS repurchase_rate,
       avg(wait) AS avg_days_to_next, CAST(sum(revenue) AS DOUBLE) / count(*) AS revenue_after
FROM followed GROUP BY 1, 2
