-- Reference result of product_revenue_profit_rank, appended to the star_model.sql prelude.
merch AS (
    SELECT i.*, o.order_date, p.category, p.cost_price, p.list_price, p.product_id AS dim_product_id
    FROM fact_order_items i
    LEFT JOIN fact_orders o ON i.order_id = o.order_id
    LEFT JOIN dim_products p ON i.product_id = p.product_id
    WHERE o.order_status IS NULL OR o.order_status NOT IN ('Cancelled', 'Returned')
),
per_product AS (
    SELECT product_id, sum(line_total) AS rev, sum(quantity * cost_price) AS cost FROM merch GROUP BY 1
),
vals AS (
    SELECT p.product_id, x.rev,
           CASE WHEN x.rev IS NULL AND x.cost IS NULL THEN NULL ELSE coalesce(x.rev, 0) - coalesce(x.cost, 0) END AS gp
    FROM dim_products p LEFT JOIN per_product x ON p.product_id = x.product_id
),
ranked AS (
    SELECT *, rank() OVER (ORDER BY coalesce(rev, 0) DESC) AS rr, rank() OVER (ORDER BY coalesce(gp, 0) DESC) AS pr FROM vals
)
SELECT product_id, CAST(rev AS DECIMAL(28,2)) AS merch_revenue, CAST(gp AS DECIMAL(38,2)) AS gross_profit,
       CAST(rr AS INTEGER) AS revenue_rank, CAST(pr AS INTEGER) AS profit_rank, CAST(rr - pr AS INTEGER) AS rank_gap
FROM ranked
