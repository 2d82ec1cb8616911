-- Reference result of channel_measures_with_totals, appended to the star_model.sql prelude.
live AS (SELECT * FROM fact_orders WHERE order_status IS NULL OR order_status <> 'Cancelled'),
spend AS (
    SELECT ch.channel, sum(m.budget_usd) AS s
    FROM fact_marketing_campaigns m LEFT JOIN dim_channel ch ON m.channel_key = ch.channel_key GROUP BY 1
),
customers AS (
    SELECT ch.channel, count(DISTINCT c.customer_id) + max(CASE WHEN c.customer_id IS NULL THEN 1 ELSE 0 END) AS n
    FROM dim_customers c LEFT JOIN dim_channel ch ON c.acquisition_channel_key = ch.channel_key GROUP BY 1
),
revenue AS (
    SELECT ch.channel, sum(o.order_total) AS r
    FROM live o LEFT JOIN dim_customers c ON o.customer_id = c.customer_id
    LEFT JOIN dim_channel ch ON c.acquisition_channel_key = ch.channel_key GROUP BY 1
),
keys AS (SELECT channel FROM spend UNION SELECT channel FROM customers UNION SELECT channel FROM revenue),
per_channel AS (
    SELECT k.channel, false AS is_total, sp.s, cu.n, rv.r
    FROM keys k
    LEFT JOIN spend sp ON sp.channel IS NOT DISTINCT FROM k.channel
    LEFT JOIN customers cu ON cu.channel IS NOT DISTINCT FROM k.channel
    LEFT JOIN revenue rv ON rv.channel IS NOT DISTINCT FROM k.channel
),
all_rows AS (
    SELECT * FROM per_channel
    UNION ALL SELECT NULL, true, (SELECT sum(budget_usd) FROM fact_marketing_campaigns),
           (SELECT count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) FROM dim_customers),
           (SELECT sum(order_total) FROM live)
),
vals AS (
    SELECT channel, is_total, CAST(s AS DECIMAL(28,2)) AS total_spend,
           CAST(CASE WHEN n <> 0 THEN n END AS BIGINT) AS customers_acquired, CAST(r AS DECIMAL(28,2)) AS revenue
    FROM all_rows
)
SELECT *, CASE WHEN customers_acquired <> 0 THEN CAST(total_spend AS DOUBLE) / customers_acquired END AS cac,
       CASE WHEN total_spend <> 0 THEN CAST(revenue AS DOUBLE) / CAST(total_spend AS DOUBLE) END AS roas
FROM vals WHERE total_spend IS NOT NULL OR customers_acquired IS NOT NULL OR revenue IS NOT NULL
