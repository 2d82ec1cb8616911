-- Reference result of rank_measures_by_year, appended to the star_model.sql prelude.
periods AS (SELECT DISTINCT CAST(year(order_date) AS INTEGER) AS y FROM fact_orders WHERE order_date IS NOT NULL UNION ALL SELECT NULL),
customer_sums AS (
    SELECT c.customer_id, p.y, (
        SELECT sum(o.order_total) FROM fact_orders o
        WHERE o.customer_id = c.customer_id AND (o.order_status IS NULL OR o.order_status <> 'Cancelled')
          AND (p.y IS NULL OR year(o.order_date) = p.y)) AS revenue
    FROM dim_customers c CROSS JOIN periods p
),
merch AS (
    SELECT i.product_id, i.line_total, i.quantity * p.cost_price AS cost, year(o.order_date) AS y
    FROM fact_order_items i
    LEFT JOIN fact_orders o ON i.order_id = o.order_id
    LEFT JOIN dim_products p ON i.product_id = p.product_id
    WHERE o.order_status IS NULL OR o.order_status NOT IN ('Cancelled', 'Returned')
),
product_sums AS (
    SELECT d.product_id, p.y, sum(m.line_total) AS revenue,
           CASE WHEN sum(m.line_total) IS NOT NULL OR sum(m.cost) IS NOT NULL
                THEN coalesce(sum(m.line_total), 0) - coalesce(sum(m.cost), 0) END AS gross_profit
    FROM dim_products d CROSS JOIN periods p
    LEFT JOIN merch m ON m.product_id = d.product_id AND (p.y IS NULL OR m.y = p.y)
    GROUP BY d.product_id, p.y
),
product_ranks AS (
    SELECT *, rank() OVER (PARTITION BY y ORDER BY coalesce(revenue, 0) DESC) AS rr,
           rank() OVER (PARTITION BY y ORDER BY coalesce(gross_profit, 0) DESC) AS pr
    FROM product_sums
)
SELECT 'customer' AS member_type, customer_id AS member_id, y AS order_year, CAST(revenue AS DECIMAL(28,2)) AS revenue,
       CAST(NULL AS DECIMAL(38,2)) AS gross_profit,
       CAST(rank() OVER (PARTITION BY y ORDER BY coalesce(revenue, 0) DESC) AS INTEGER) AS revenue_rank,
       CAST(NULL AS INTEGER) AS profit_rank, CAST(NULL AS INTEGER) AS rank_gap
FROM customer_sums
UNION ALL
SELECT 'product', CAST(product_id AS VARCHAR), y, CAST(revenue AS DECIMAL(28,2)), CAST(gross_profit AS DECIMAL(38,2)),
       CAST(rr AS INTEGER), CAST(pr AS INTEGER), CAST(rr - pr AS INTEGER)
FROM product_ranks
