-- Reference result of channel_cac_roas, appended to the star_model.sql prelude.
customers AS (
    SELECT ch.channel, count(DISTINCT c.customer_id) AS customers_acquired
    FROM dim_customers c JOIN dim_channel ch ON c.acquisition_channel_key = ch.channel_key GROUP BY 1
),
revenue AS (
    SELECT ch.channel, sum(o.order_total) AS revenue
    FROM fact_orders o JOIN dim_customers c ON o.customer_id = c.customer_id
    JOIN dim_channel ch ON c.acquisition_channel_key = ch.channel_key
    WHERE o.order_status <> 'Cancelled' GROUP BY 1
),
spend AS (
    SELECT ch.channel, sum(m.budget_usd) AS total_spend
    FROM fact_marketing_campaigns m JOIN dim_channel ch ON m.channel_key = ch.channel_key GROUP BY 1
)
SELECT c.channel, CAST(s.total_spend AS DECIMAL(28,2)) AS total_spend,
       CAST(c.customers_acquired AS BIGINT) AS customers_acquired, CAST(r.revenue AS DECIMAL(28,2)) AS revenue,
       CASE WHEN CAST(c.customers_acquired * 100 AS HUGEINT) <> 0 THEN CAST(CAST(sign((CAST(CAST((s.total_spend) * 100 AS HUGEINT) AS HUGEINT) * 100)) * sign(CAST(c.customers_acquired * 100 AS HUGEINT)) * ((2 * abs((CAST(CAST((s.total_spend) * 100 AS HUGEINT) AS HUGEINT) * 100)) + abs(CAST(c.customers_acquired * 100 AS HUGEINT))) // (2 * abs(CAST(c.customers_acquired * 100 AS HUGEINT)))) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) END AS cac,
       CASE WHEN CAST(CAST((s.total_spend) * 100 AS HUGEINT) AS HUGEINT) <> 0 THEN CAST(CAST(sign((CAST(CAST((r.revenue) * 100 AS HUGEINT) AS HUGEINT) * 100)) * sign(CAST(CAST((s.total_spend) * 100 AS HUGEINT) AS HUGEINT)) * ((2 * abs((CAST(CAST((r.revenue) * 100 AS HUGEINT) AS HUGEINT) * 100)) + abs(CAST(CAST((s.total_spend) * 100 AS HUGEINT) AS HUGEINT))) // (2 * abs(CAST(CAST((s.total_spend) * 100 AS HUGEINT) AS HUGEINT)))) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) END AS roas
FROM customers c LEFT JOIN spend s ON c.channel = s.channel LEFT JOIN revenue r ON c.channel = r.channel
