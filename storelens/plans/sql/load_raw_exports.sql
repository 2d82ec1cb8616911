-- Reference result of load_raw_exports, appended to the star_model.sql prelude.
SELECT 'raw_customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 9 AS column_count FROM raw_customers
UNION ALL SELECT 'raw_products', count(*), 8 FROM raw_products
UNION ALL SELECT 'raw_orders', count(*), 9 FROM raw_orders
UNION ALL SELECT 'raw_order_items', count(*), 6 FROM raw_order_items
UNION ALL SELECT 'raw_campaigns', count(*), 8 FROM raw_campaigns
UNION ALL SELECT 'raw_web_traffic', count(*), 8 FROM raw_web_traffic
UNION ALL SELECT 'raw_tickets', count(*), 9 FROM raw_tickets
UNION ALL SELECT 'channel_lookup', count(*), 2 FROM channel_lookup
