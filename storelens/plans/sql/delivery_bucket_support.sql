-- Reference result of delivery_bucket_support, appended to the star_model.sql prelude.
delivered AS (
    SELECT order_id, CASE WHEN delivery_days <= 2 THEN '0-2 days' WHEN delivery_days <= 4 THEN '3-4 days'
                          WHEN delivery_days <= 7 THEN '5-7 days' WHEN delivery_days <= 10 THEN '8-10 days'
                          ELSE '11+ days' END AS delivery_bucket
    FROM fact_orders WHERE order_status = 'Delivered'
),
joined AS (
    SELECT d.delivery_bucket, d.order_id, t.ticket_id, t.satisfaction_score
    FROM delivered d LEFT JOIN fact_support_tickets t ON t.order_id = d.order_id
),
per_bucket AS (
    SELECT delivery_bucket, count(DISTINCT order_id) AS orders, count(DISTINCT ticket_id) AS tickets,
           sum(satisfaction_score) AS score_sum, count(satisfaction_score) AS score_n
    FROM joined GROUP BY 1
)
SELECT delivery_bucket, CAST(orders AS BIGINT) AS orders_in_bucket, CAST(tickets AS BIGINT) AS tickets_in_bucket,
       CASE WHEN CAST(orders AS HUGEINT) <> 0 THEN CAST(sign((CAST(tickets * 100 AS HUGEINT) * 10)) * sign(CAST(orders AS HUGEINT)) * ((2 * abs((CAST(tickets * 100 AS HUGEINT) * 10)) + abs(CAST(orders AS HUGEINT))) // (2 * abs(CAST(orders AS HUGEINT)))) AS DOUBLE) / 10.0 END AS ticket_rate_pct,
       CASE WHEN CAST(score_n * 10 AS HUGEINT) <> 0 THEN CAST(sign((CAST(CAST(score_sum * 10 AS HUGEINT) AS HUGEINT) * 100)) * sign(CAST(score_n * 10 AS HUGEINT)) * ((2 * abs((CAST(CAST(score_sum * 10 AS HUGEINT) AS HUGEINT) * 100)) + abs(CAST(score_n * 10 AS HUGEINT))) // (2 * abs(CAST(score_n * 10 AS HUGEINT)))) AS DOUBLE) / 100.0 END AS avg_satisfaction
FROM per_bucket
