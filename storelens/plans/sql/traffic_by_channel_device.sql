-- Reference result of traffic_by_channel_device, appended to the star_model.sql prelude.
traffic AS (
    SELECT t.channel_key, ch.channel, t.device, sum(t.sessions) AS total_sessions,
           CAST(sum(t.bounce_rate) AS DOUBLE) / count(t.bounce_rate) AS avg_bounce_rate,
           CAST(sum(t.avg_session_duration_sec) AS DOUBLE) / count(t.avg_session_duration_sec) AS avg_session_duration
    FROM fact_website_traffic t JOIN dim_channel ch ON t.channel_key = ch.channel_key
    GROUP BY 1, 2, 3
),
orders AS (
    SELECT c.acquisition_channel_key AS channel_key, count(DISTINCT o.order_id) AS n
    FROM fact_orders o JOIN dim_customers c ON o.customer_id = c.customer_id
    WHERE o.order_status <> 'Cancelled' GROUP BY 1
)
SELECT t.channel, t.device, CAST(t.total_sessions AS BIGINT) AS total_sessions, t.avg_bounce_rate,
       t.avg_session_duration, CAST(coalesce(o.n, 0) AS BIGINT) AS orders_from_channel
FROM traffic t LEFT JOIN orders o ON t.channel_key = o.channel_key
