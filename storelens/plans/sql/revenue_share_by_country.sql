-- Reference result of revenue_share_by_country, appended to the star_model.sql prelude.
live AS (SELECT * FROM fact_orders WHERE order_status IS NULL OR order_status <> 'Cancelled'),
per_country AS (
    SELECT c.country, sum(o.order_total) AS revenue
    FROM live o LEFT JOIN dim_customers c ON o.customer_id = c.customer_id GROUP BY 1
)
SELECT country, CAST(revenue AS DECIMAL(28,2)) AS revenue,
       CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) AS revenue_share,
       CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM per_country
