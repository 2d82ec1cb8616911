-- Reference result of upsert_customers_incremental: after all merges the stored dimension equals dim_customers.
SELECT * FROM dim_customers
