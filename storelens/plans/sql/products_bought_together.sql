-- Reference result of products_bought_together, appended to the star_model.sql prelude.
basket AS (
    SELECT DISTINCT i.order_id, i.product_id, p.category
    FROM fact_order_items i
    JOIN dim_products p ON i.product_id = p.product_id
    JOIN fact_orders o ON i.order_id = o.order_id
    WHERE o.order_status NOT IN ('Cancelled', 'Returned')
),
single AS (SELECT product_id, count(*) AS n FROM basket GROUP BY 1)
SELECT a.product_id AS product_a, b.product_id AS product_b, any_value(a.category) AS category_a,
       any_value(b.category) AS category_b, count(*) AS orders_together, any_value(sa.n) AS orders_a, any_value(sb.n) AS orders_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM basket)
           / (CAST(any_value(sa.n) AS DOUBLE) * any_value(sb.n)) AS lift
FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN single sa ON sa.product_id = a.product_id JOIN single sb ON sb.product_id = b.product_id
GROUP BY 1, 2
