-- Reference result of aov_by_segment, appended to the star_model.sql prelude.
live AS (SELECT * FROM fact_orders WHERE order_status IS NULL OR order_status <> 'Cancelled'),
per_segment AS (
    SELECT c.customer_segment, sum(o.order_total) AS total_revenue, count(DISTINCT o.order_id) AS total_orders
    FROM live o LEFT JOIN dim_customers c ON o.customer_id = c.customer_id GROUP BY 1
)
SELECT customer_segment, CAST(total_revenue AS DECIMAL(28,2)) AS total_revenue, CAST(total_orders AS BIGINT) AS total_orders,
       CAST(total_revenue AS DOUBLE) / total_orders AS aov
FROM per_segment
