-- Reference result of rank_measures_by_group, appended to the star_model.sql prelude.
customer_sums AS (
    SELECT c.*, o.revenue FROM dim_customers c LEFT JOIN (
        SELECT customer_id, sum(order_total) AS revenue FROM fact_orders
        WHERE order_status IS NULL OR order_status <> 'Cancelled' GROUP BY 1) o ON o.customer_id = c.customer_id
),
customer_groups AS (
    SELECT 'country' AS grouping_, country AS group_value, customer_id, revenue FROM customer_sums
    UNION ALL SELECT 'customer_segment', customer_segment, customer_id, revenue FROM customer_sums
    UNION ALL SELECT 'acquisition_channel_key', CAST(acquisition_channel_key AS VARCHAR), customer_id, revenue FROM customer_sums
),
merch AS (
    SELECT i.product_id, sum(i.line_total) AS revenue, sum(i.quantity) AS units
    FROM fact_order_items i LEFT JOIN fact_orders o ON i.order_id = o.order_id
    WHERE o.order_status IS NULL OR o.order_status NOT IN ('Cancelled', 'Returned') GROUP BY 1
),
product_sums AS (
    SELECT p.*, m.revenue,
           CASE WHEN m.revenue IS NOT NULL OR m.units * p.cost_price IS NOT NULL
                THEN coalesce(m.revenue, 0) - coalesce(m.units * p.cost_price, 0) END AS gross_profit
    FROM dim_products p LEFT JOIN merch m ON m.product_id = p.product_id
),
product_groups AS (
    SELECT 'category' AS grouping_, category AS group_value, product_id, revenue, gross_profit FROM product_sums
    UNION ALL SELECT 'sub_category', sub_category, product_id, revenue, gross_profit FROM product_sums
    UNION ALL SELECT 'brand', brand, product_id, revenue, gross_profit FROM product_sums
),
product_ranks AS (
    SELECT *, rank() OVER (PARTITION BY grouping_, group_value ORDER BY coalesce(revenue, 0) DESC) AS rr,
           rank() OVER (PARTITION BY grouping_, group_value ORDER BY coalesce(gross_profit, 0) DESC) AS pr
    FROM product_groups
)
SELECT grouping_ AS "grouping", group_value, customer_id AS member_id, CAST(revenue AS DECIMAL(28,2)) AS revenue,
       CAST(NULL AS DECIMAL(38,2)) AS gross_profit,
       CAST(rank() OVER (PARTITION BY grouping_, group_value ORDER BY coalesce(revenue, 0) DESC) AS INTEGER) AS revenue_rank,
       CAST(NULL AS INTEGER) AS profit_rank, CAST(NULL AS INTEGER) AS rank_gap
FROM customer_groups
UNION ALL
SELECT grouping_, group_value, CAST(product_id AS VARCHAR), CAST(revenue AS DECIMAL(28,2)), CAST(gross_profit AS DECIMAL(38,2)),
       CAST(rr AS INTEGER), CAST(pr AS INTEGER), CAST(rr - pr AS INTEGER)
FROM product_ranks
