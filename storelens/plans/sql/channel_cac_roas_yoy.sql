-- Reference result of channel_cac_roas_yoy, appended to the star_model.sql prelude.
live AS (SELECT * FROM fact_orders WHERE order_status IS NULL OR order_status <> 'Cancelled'),
spend AS (SELECT channel_key, year(start_date) AS year, sum(budget_usd) AS s FROM fact_marketing_campaigns GROUP BY 1, 2),
revenue AS (
    SELECT c.acquisition_channel_key AS channel_key, year(o.order_date) AS year, sum(o.order_total) AS r
    FROM live o JOIN dim_customers c ON o.customer_id = c.customer_id GROUP BY 1, 2
),
customers AS (
    SELECT acquisition_channel_key AS channel_key,
           count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS n
    FROM dim_customers GROUP BY 1
),
grid AS (
    SELECT ch.channel, y.year, sp.s, spp.s AS s_py, rv.r, rvp.r AS r_py, CASE WHEN cu.n <> 0 THEN cu.n END AS n
    FROM dim_channel ch CROSS JOIN calendar_years y
    LEFT JOIN spend sp ON sp.channel_key = ch.channel_key AND sp.year = y.year
    LEFT JOIN spend spp ON spp.channel_key = ch.channel_key AND spp.year = y.year - 1
    LEFT JOIN revenue rv ON rv.channel_key = ch.channel_key AND rv.year = y.year
    LEFT JOIN revenue rvp ON rvp.channel_key = ch.channel_key AND rvp.year = y.year - 1
    LEFT JOIN customers cu ON cu.channel_key = ch.channel_key
),
vals AS (
    SELECT channel, CAST(year AS INTEGER) AS year,
           CASE WHEN n <> 0 THEN CAST(s AS DOUBLE) / n END AS cac,
           CASE WHEN n <> 0 THEN CAST(s_py AS DOUBLE) / n END AS cac_py,
           CASE WHEN s <> 0 THEN CAST(r AS DOUBLE) / CAST(s AS DOUBLE) END AS roas,
           CASE WHEN s_py <> 0 THEN CAST(r_py AS DOUBLE) / CAST(s_py AS DOUBLE) END AS roas_py
    FROM grid
)
SELECT * FROM vals WHERE cac IS NOT NULL OR cac_py IS NOT NULL OR roas IS NOT NULL OR roas_py IS NOT NULL
