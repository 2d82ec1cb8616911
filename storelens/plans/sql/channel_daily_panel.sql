-- Reference result of channel_daily_panel, appended to the star_model.sql prelude.
spans AS (
    SELECT channel_key, budget_usd, start_date,
           greatest(start_date, coalesce(end_date, (SELECT max(traffic_date) FROM fact_website_traffic))) AS last_date
    FROM fact_marketing_campaigns
),
spend AS (
    SELECT d.date, s.channel_key, sum(CAST(s.budget_usd AS DOUBLE) / (s.last_date - s.start_date + 1)) AS v
    FROM dim_date d JOIN spans s ON d.date BETWEEN s.start_date AND s.last_date GROUP BY 1, 2
),
sessions AS (SELECT traffic_date AS date, channel_key, sum(sessions) AS v FROM fact_website_traffic GROUP BY 1, 2),
signups AS (SELECT signup_date AS date, acquisition_channel_key AS channel_key, count(*) AS v FROM dim_customers GROUP BY 1, 2),
live AS (
    SELECT o.order_date AS date, c.acquisition_channel_key AS channel_key, count(*) AS n, sum(o.order_total) AS v
    FROM fact_orders o JOIN dim_customers c ON o.customer_id = c.customer_id
    WHERE o.order_status IS NULL OR o.order_status <> 'Cancelled' GROUP BY 1, 2
)
SELECT k.channel_key, k.channel, d.date, coalesce(a.v, 0) AS spend, CAST(coalesce(b.v, 0) AS BIGINT) AS sessions,
       coalesce(c.v, 0) AS signups, coalesce(l.n, 0) AS live_orders, CAST(coalesce(l.v, 0) AS DECIMAL(28,2)) AS live_revenue
FROM dim_channel k CROSS JOIN dim_date d
LEFT JOIN spend a ON a.date = d.date AND a.channel_key = k.channel_key
LEFT JOIN sessions b ON b.date = d.date AND b.channel_key = k.channel_key
LEFT JOIN signups c ON c.date = d.date AND c.channel_key = k.channel_key
LEFT JOIN live l ON l.date = d.date AND l.channel_key = k.channel_key
