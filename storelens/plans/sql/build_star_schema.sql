-- Reference result of build_star_schema, appended to the star_model.sql prelude.
counts AS (
    SELECT 'fact_orders' AS table_name, count(*) AS n FROM fact_orders
    UNION ALL SELECT 'fact_order_items', count(*) FROM fact_order_items
    UNION ALL SELECT 'fact_marketing_campaigns', count(*) FROM fact_marketing_campaigns
    UNION ALL SELECT 'fact_website_traffic', count(*) FROM fact_website_traffic
    UNION ALL SELECT 'fact_support_tickets', count(*) FROM fact_support_tickets
    UNION ALL SELECT 'dim_customers', count(*) FROM dim_customers
    UNION ALL SELECT 'dim_products', count(*) FROM dim_products
    UNION ALL SELECT 'dim_channel', count(*) FROM dim_channel
    UNION ALL SELECT 'dim_date', count(*) FROM dim_date
    UNION ALL SELECT 'quarantine_order_items', count(*) FROM quarantine_order_items
    UNION ALL SELECT 'quarantine_products', count(*) FROM quarantine_products
    UNION ALL SELECT 'orphan_order_items', count(*) FROM orphan_order_items
    UNION ALL SELECT 'orphan_tickets', count(*) FROM orphan_tickets
)
SELECT table_name, CAST(n AS BIGINT) AS row_count FROM counts
