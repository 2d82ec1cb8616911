-- Reference result of channel_value, appended to the star_model.sql prelude.
joined AS (
    SELECT ch.channel, c.customer_id, o.order_id, o.order_total
    FROM dim_customers c
    JOIN dim_channel ch ON c.acquisition_channel_key = ch.channel_key
    LEFT JOIN fact_orders o ON o.customer_id = c.customer_id AND o.order_status <> 'Cancelled'
    WHERE c.acquisition_channel_key IS NOT NULL
),
per_channel AS (
    SELECT channel, count(DISTINCT customer_id) AS customer_count, sum(order_total) AS total_revenue,
           count(DISTINCT order_id) AS total_orders
    FROM joined GROUP BY 1
)
SELECT channel, CAST(customer_count AS BIGINT) AS customer_count,
       CAST(total_revenue AS DECIMAL(28,2)) AS total_revenue, CAST(total_orders AS BIGINT) AS total_orders,
       CASE WHEN CAST(customer_count * 100 AS HUGEINT) <> 0 THEN CAST(CAST(sign((CAST(CAST((total_revenue) * 100 AS HUGEINT) AS HUGEINT) * 100)) * sign(CAST(customer_count * 100 AS HUGEINT)) * ((2 * abs((CAST(CAST((total_revenue) * 100 AS HUGEINT) AS HUGEINT) * 100)) + abs(CAST(customer_count * 100 AS HUGEINT))) // (2 * abs(CAST(customer_count * 100 AS HUGEINT)))) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) END AS revenue_per_customer,
       CAST(rank() OVER (ORDER BY customer_count DESC) AS INTEGER) AS acquisition_rank,
       CAST(rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS value_rank
FROM per_channel
