-- Reference result of order_delivery_buckets, appended to the star_model.sql prelude.
SELECT order_id, delivery_days,
       CASE WHEN delivery_days IS NULL OR delivery_days <= 2 THEN '0-2 days' WHEN delivery_days <= 4 THEN '3-4 days'
            WHEN delivery_days <= 7 THEN '5-7 days' WHEN delivery_days <= 10 THEN '8-10 days' ELSE '11+ days' END AS delivery_bucket,
       CAST(CASE WHEN delivery_days IS NULL OR delivery_days <= 2 THEN 1 WHEN delivery_days <= 4 THEN 2
            WHEN delivery_days <= 7 THEN 3 WHEN delivery_days <= 10 THEN 4 ELSE 5 END AS INTEGER) AS bucket_sort
FROM fact_orders
