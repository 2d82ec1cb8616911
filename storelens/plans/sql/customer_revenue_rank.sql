-- Reference result of customer_revenue_rank, appended to the star_model.sql prelude.
live AS (SELECT * FROM fact_orders WHERE order_status IS NULL OR order_status <> 'Cancelled'),
per_customer AS (SELECT customer_id, sum(order_total) AS rev FROM live GROUP BY 1)
SELECT c.customer_id, CAST(p.rev AS DECIMAL(28,2)) AS total_revenue,
       CAST(rank() OVER (ORDER BY coalesce(p.rev, 0) DESC) AS INTEGER) AS revenue_rank
FROM dim_customers c LEFT JOIN per_customer p ON c.customer_id = p.customer_id
