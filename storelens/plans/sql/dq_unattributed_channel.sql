-- Reference result of dq_unattributed_channel, appended to the star_model.sql prelude.
no_channel AS (SELECT * FROM dim_customers WHERE acquisition_channel_key IS NULL),
orders AS (
    SELECT count(*) AS n, sum(order_total) AS rev FROM fact_orders
    WHERE order_status <> 'Cancelled' AND customer_id IN (SELECT customer_id FROM no_channel)
)
SELECT CAST((SELECT count(*) FROM no_channel) AS BIGINT) AS customers_without_channel, CAST(n AS BIGINT) AS orders,
       CAST(coalesce(rev, 0) AS DECIMAL(28,2)) AS live_revenue
FROM orders
