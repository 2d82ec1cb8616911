-- Reference result of upsert_orders_incremental: after all merges the stored fact equals fact_orders.
SELECT * FROM fact_orders
