-- Reference result of cx_delivery_measures, appended to the star_model.sql prelude.
bucketed AS (
    SELECT order_id,
           CASE WHEN delivery_days IS NULL OR delivery_days <= 2 THEN '0-2 days' WHEN delivery_days <= 4 THEN '3-4 days'
                WHEN delivery_days <= 7 THEN '5-7 days' WHEN delivery_days <= 10 THEN '8-10 days' ELSE '11+ days' END AS b
    FROM fact_orders
),
orders AS (SELECT b, count(*) AS n FROM bucketed GROUP BY 1),
tickets AS (
    SELECT o.b, count(*) AS n, CAST(sum(t.satisfaction_score) AS DOUBLE) / count(t.satisfaction_score) AS sat
    FROM fact_support_tickets t LEFT JOIN bucketed o ON t.order_id = o.order_id GROUP BY 1
),
keys AS (SELECT b FROM orders UNION SELECT b FROM tickets)
SELECT k.b AS delivery_bucket,
       CAST(CASE k.b WHEN '0-2 days' THEN 1 WHEN '3-4 days' THEN 2 WHEN '5-7 days' THEN 3 WHEN '8-10 days' THEN 4
                     WHEN '11+ days' THEN 5 END AS INTEGER) AS bucket_sort,
       CAST(t.n AS BIGINT) AS total_tickets, t.sat AS avg_satisfaction, CAST(o.n AS BIGINT) AS orders_in_bucket,
       CASE WHEN o.n <> 0 AND t.n <> 0 THEN CAST(t.n AS DOUBLE) / o.n END AS ticket_rate
FROM keys k LEFT JOIN orders o ON o.b IS NOT DISTINCT FROM k.b LEFT JOIN tickets t ON t.b IS NOT DISTINCT FROM k.b
