-- Reference result of star_schema_integrity_check, appended to the star_model.sql prelude.
checks AS (
    SELECT 'orders_customer' AS check_name, count(*) AS checked,
           count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL)) AS failing
    FROM fact_orders
    UNION ALL SELECT 'items_order', count(*),
           count(*) FILTER (WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM fact_orders)) FROM fact_order_items
    UNION ALL SELECT 'items_product', count(*),
           count(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM dim_products)) FROM fact_order_items
    UNION ALL SELECT 'tickets_order', count(*),
           count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM fact_orders)) FROM fact_support_tickets
    UNION ALL SELECT 'tickets_customer', count(*),
           count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL)) FROM fact_support_tickets
    UNION ALL SELECT 'customers_channel', count(*),
           count(*) FILTER (WHERE acquisition_channel_key IS NOT NULL AND acquisition_channel_key NOT IN (SELECT channel_key FROM dim_channel)) FROM dim_customers
    UNION ALL SELECT 'campaigns_channel', count(*),
           count(*) FILTER (WHERE channel_key IS NULL OR channel_key NOT IN (SELECT channel_key FROM dim_channel)) FROM fact_marketing_campaigns
    UNION ALL SELECT 'traffic_channel', count(*),
           count(*) FILTER (WHERE channel_key IS NULL OR channel_key NOT IN (SELECT channel_key FROM dim_channel)) FROM fact_website_traffic
    UNION ALL SELECT 'tickets_channel', count(*),
           count(*) FILTER (WHERE channel_key IS NULL OR channel_key NOT IN (SELECT channel_key FROM dim_channel)) FROM fact_support_tickets
)
SELECT check_name, CAST(checked AS BIGINT) AS rows_checked, CAST(failing AS BIGINT) AS rows_failing FROM checks
