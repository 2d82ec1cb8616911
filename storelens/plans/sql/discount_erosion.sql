-- Reference result of discount_erosion, appended to the star_model.sql prelude.
kept AS (
    SELECT p.category, p.product_name, i.quantity, i.line_total, p.cost_price, p.list_price
    FROM fact_order_items i
    JOIN dim_products p ON i.product_id = p.product_id
    JOIN fact_orders o ON i.order_id = o.order_id
    WHERE o.order_status NOT IN ('Cancelled', 'Returned')
),
per_category AS (
    SELECT category, sum(line_total) AS net, sum(CASE WHEN quantity IS NOT NULL THEN quantity * list_price END) AS gross
    FROM kept GROUP BY 1
)
SELECT category, CAST(net AS DECIMAL(28,2)) AS net_revenue, CAST(gross AS DECIMAL(38,2)) AS gross_revenue_before_discount,
       CAST(gross - net AS DECIMAL(38,2)) AS discount_amount,
       CASE WHEN CAST(CAST((gross) * 100 AS HUGEINT) AS HUGEINT) <> 0 THEN CAST(sign((CAST(CAST(((gross - net) * 100) * 100 AS HUGEINT) AS HUGEINT) * 10)) * sign(CAST(CAST((gross) * 100 AS HUGEINT) AS HUGEINT)) * ((2 * abs((CAST(CAST(((gross - net) * 100) * 100 AS HUGEINT) AS HUGEINT) * 10)) + abs(CAST(CAST((gross) * 100 AS HUGEINT) AS HUGEINT))) // (2 * abs(CAST(CAST((gross) * 100 AS HUGEINT) AS HUGEINT)))) AS DOUBLE) / 10.0 END AS discount_pct_of_gross
FROM per_category
