-- Reference result of data_quality_summary, appended to the star_model.sql prelude.
checks AS (
    SELECT 'customer_duplicates' AS check_name, (SELECT count(*) FROM raw_customers) - (SELECT count(*) FROM dim_customers) AS n
    UNION ALL SELECT 'product_duplicates', (SELECT count(*) FROM raw_products) - (SELECT count(*) FROM dim_products)
    UNION ALL SELECT 'order_duplicates', (SELECT count(*) FROM raw_orders) - (SELECT count(*) FROM fact_orders)
    UNION ALL SELECT 'null_segment', (SELECT count(*) FROM dim_customers_full WHERE segment_was_null)
    UNION ALL SELECT 'null_channel', (SELECT count(*) FROM dim_customers WHERE acquisition_channel_key IS NULL)
    UNION ALL SELECT 'null_coupon', (SELECT count(*) FROM fact_orders_full WHERE coupon_was_null)
    UNION ALL SELECT 'invalid_order_items', (SELECT count(*) FROM quarantine_order_items)
    UNION ALL SELECT 'invalid_products', (SELECT count(*) FROM quarantine_products)
    UNION ALL SELECT 'orphan_order_items', (SELECT count(*) FROM orphan_order_items)
    UNION ALL SELECT 'orphan_tickets', (SELECT count(*) FROM orphan_tickets)
)
SELECT check_name, CAST(n AS BIGINT) AS row_count FROM checks
