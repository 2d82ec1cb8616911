-- Reference result of marketing_measures_by_channel, appended to the star_model.sql prelude.
live AS (SELECT * FROM fact_orders WHERE order_status IS NULL OR order_status <> 'Cancelled'),
spend AS (SELECT channel_key, sum(budget_usd) AS s FROM fact_marketing_campaigns GROUP BY 1),
customers AS (
    SELECT acquisition_channel_key AS channel_key,
           count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS n
    FROM dim_customers GROUP BY 1
),
orders AS (
    SELECT c.acquisition_channel_key AS channel_key, sum(o.order_total) AS rev, count(DISTINCT o.order_id) AS n
    FROM live o JOIN dim_customers c ON o.customer_id = c.customer_id GROUP BY 1
),
sessions AS (SELECT channel_key, sum(sessions) AS n FROM fact_website_traffic GROUP BY 1),
vals AS (
    SELECT ch.channel, CAST(sp.s AS DECIMAL(28,2)) AS total_spend,
           CAST(CASE WHEN cu.n <> 0 THEN cu.n END AS BIGINT) AS customers_acquired,
           CAST(o.rev AS DECIMAL(28,2)) AS live_revenue, CAST(CASE WHEN o.n <> 0 THEN o.n END AS BIGINT) AS live_orders,
           CAST(se.n AS BIGINT) AS total_sessions
    FROM dim_channel ch
    LEFT JOIN spend sp ON sp.channel_key = ch.channel_key
    LEFT JOIN customers cu ON cu.channel_key = ch.channel_key
    LEFT JOIN orders o ON o.channel_key = ch.channel_key
    LEFT JOIN sessions se ON se.channel_key = ch.channel_key
)
SELECT *, CASE WHEN customers_acquired <> 0 THEN CAST(total_spend AS DOUBLE) / customers_acquired END AS blended_cac,
       CASE WHEN total_spend <> 0 THEN CAST(live_revenue AS DOUBLE) / CAST(total_spend AS DOUBLE) END AS blended_roas,
       CASE WHEN total_sessions <> 0 THEN CAST(live_orders AS DOUBLE) / total_sessions END AS conversion_rate
FROM vals
WHERE total_spend IS NOT NULL OR customers_acquired IS NOT NULL OR live_revenue IS NOT NULL
   OR live_orders IS NOT NULL OR total_sessions IS NOT NULL
