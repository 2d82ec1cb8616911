-- Reference result of dq_placeholder_customers, appended to the star_model.sql prelude.
grouped AS (
    SELECT CASE WHEN o.customer_id = 'UNKNOWN' THEN 'UNKNOWN' END AS customer_id, o.order_status, o.order_total
    FROM fact_orders o
    WHERE o.customer_id = 'UNKNOWN' OR o.customer_id NOT IN (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL)
),
keys AS (SELECT 'UNKNOWN' AS customer_id UNION ALL SELECT NULL)
SELECT k.customer_id, CAST(count(g.order_total) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE g.order_status <> 'Cancelled') AS BIGINT) AS live_orders,
       CAST(coalesce(sum(g.order_total) FILTER (WHERE g.order_status <> 'Cancelled'), 0) AS DECIMAL(28,2)) AS live_revenue
FROM keys k LEFT JOIN grouped g ON g.customer_id IS NOT DISTINCT FROM k.customer_id
GROUP BY 1
