-- Reference result of revenue_share_by_category, appended to the star_model.sql prelude.
lines AS (
    SELECT i.product_id, i.line_total FROM fact_order_items i LEFT JOIN fact_orders o ON i.order_id = o.order_id
    WHERE o.order_status IS NULL OR o.order_status NOT IN ('Cancelled', 'Returned')
),
per_category AS (
    SELECT p.category, sum(l.line_total) AS revenue FROM lines l LEFT JOIN dim_products p ON l.product_id = p.product_id
    GROUP BY 1
)
SELECT category, CAST(revenue AS DECIMAL(28,2)) AS revenue,
       CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) AS revenue_share,
       CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM per_category
