-- Reference result of product_rank_gap, appended to the star_model.sql prelude.
kept AS (
    SELECT p.category, p.product_name, i.quantity, i.line_total, p.cost_price, p.list_price
    FROM fact_order_items i
    JOIN dim_products p ON i.product_id = p.product_id
    JOIN fact_orders o ON i.order_id = o.order_id
    WHERE o.order_status NOT IN ('Cancelled', 'Returned')
),
per_name AS (
    SELECT category, product_name, sum(line_total) AS revenue, sum(line_total) - sum(quantity * cost_price) AS gross_profit
    FROM kept GROUP BY 1, 2
),
ranked AS (
    SELECT *, rank() OVER (ORDER BY revenue DESC NULLS LAST) AS revenue_rank,
           rank() OVER (ORDER BY gross_profit DESC NULLS LAST) AS profit_rank
    FROM per_name
)
SELECT category, product_name, CAST(revenue AS DECIMAL(28,2)) AS revenue,
       CASE WHEN CAST(CAST((revenue) * 100 AS HUGEINT) AS HUGEINT) <> 0 THEN CAST(sign((CAST(CAST((gross_profit * 100) * 100 AS HUGEINT) AS HUGEINT) * 10)) * sign(CAST(CAST((revenue) * 100 AS HUGEINT) AS HUGEINT)) * ((2 * abs((CAST(CAST((gross_profit * 100) * 100 AS HUGEINT) AS HUGEINT) * 10)) + abs(CAST(CAST((revenue) * 100 AS HUGEINT) AS HUGEINT))) // (2 * abs(CAST(CAST((revenue) * 100 AS HUGEINT) AS HUGEINT)))) AS DOUBLE) / 10.0 END AS margin_pct,
       CAST(revenue_rank AS INTEGER) AS revenue_rank, CAST(profit_rank AS INTEGER) AS profit_rank,
       CAST(revenue_rank - profit_rank AS INTEGER) AS rank_gap
FROM ranked ORDER BY rank_gap DESC, category ASC, product_name ASC LIMIT 20
