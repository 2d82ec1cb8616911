-- Reference result of merch_measures_by_category, appended to the star_model.sql prelude.
merch AS (
    SELECT i.*, o.order_date, p.category, p.cost_price, p.list_price, p.product_id AS dim_product_id
    FROM fact_order_items i
    LEFT JOIN fact_orders o ON i.order_id = o.order_id
    LEFT JOIN dim_products p ON i.product_id = p.product_id
    WHERE o.order_status IS NULL OR o.order_status NOT IN ('Cancelled', 'Returned')
),
per_category AS (
    SELECT category, sum(line_total) AS rev, sum(quantity * cost_price) AS cost, sum(quantity * list_price) AS gross
    FROM merch GROUP BY 1
),
vals AS (
    SELECT *, CASE WHEN rev IS NULL AND cost IS NULL THEN NULL ELSE coalesce(rev, 0) - coalesce(cost, 0) END AS gp,
              CASE WHEN gross IS NULL AND rev IS NULL THEN NULL ELSE coalesce(gross, 0) - coalesce(rev, 0) END AS disc
    FROM per_category
)
SELECT category, CAST(rev AS DECIMAL(28,2)) AS merch_revenue, CAST(cost AS DECIMAL(38,2)) AS merch_cost,
       CAST(gp AS DECIMAL(38,2)) AS gross_profit,
       CASE WHEN rev <> 0 THEN CAST(gp AS DOUBLE) / CAST(rev AS DOUBLE) END AS margin_pct,
       CAST(gross AS DECIMAL(38,2)) AS gross_revenue, CAST(disc AS DECIMAL(38,2)) AS discount_amount,
       CASE WHEN gross <> 0 THEN CAST(disc AS DOUBLE) / CAST(gross AS DOUBLE) END AS discount_pct
FROM vals
