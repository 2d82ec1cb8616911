-- Reference result of category_profitability, appended to the star_model.sql prelude.
kept AS (
    SELECT p.category, p.product_name, i.quantity, i.line_total, p.cost_price, p.list_price
    FROM fact_order_items i
    JOIN dim_products p ON i.product_id = p.product_id
    JOIN fact_orders o ON i.order_id = o.order_id
    WHERE o.order_status NOT IN ('Cancelled', 'Returned')
),
per_category AS (
    SELECT category, sum(line_total) AS revenue, sum(quantity * cost_price) AS cost, sum(quantity) AS units_sold
    FROM kept GROUP BY 1
)
SELECT category, CAST(revenue AS DECIMAL(28,2)) AS revenue, CAST(revenue - cost AS DECIMAL(38,2)) AS gross_profit,
       CASE WHEN CAST(CAST((revenue) * 100 AS HUGEINT) AS HUGEINT) <> 0 THEN CAST(sign((CAST(CAST(((revenue - cost) * 100) * 100 AS HUGEINT) AS HUGEINT) * 10)) * sign(CAST(CAST((revenue) * 100 AS HUGEINT) AS HUGEINT)) * ((2 * abs((CAST(CAST(((revenue - cost) * 100) * 100 AS HUGEINT) AS HUGEINT) * 10)) + abs(CAST(CAST((revenue) * 100 AS HUGEINT) AS HUGEINT))) // (2 * abs(CAST(CAST((revenue) * 100 AS HUGEINT) AS HUGEINT)))) AS DOUBLE) / 10.0 END AS margin_pct,
       CAST(units_sold AS BIGINT) AS units_sold
FROM per_category
