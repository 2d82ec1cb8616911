-- Reference result of demand_backtest, appended to the star_model.sql prelude.
test AS (SELECT date_trunc('month', max(order_date)) - INTERVAL 2 MONTH AS first_month FROM fact_orders),
kept AS (
    SELECT i.product_id, i.quantity, date_trunc('month', o.order_date) AS m
    FROM fact_order_items i JOIN dim_products p ON i.product_id = p.product_id JOIN fact_orders o ON i.order_id = o.order_id
    WHERE o.order_status NOT IN ('Cancelled', 'Returned')
),
before AS (SELECT * FROM kept, test WHERE m < first_month AND m >= first_month - INTERVAL 12 MONTH),
months AS (SELECT unnest([first_month, first_month + INTERVAL 1 MONTH, first_month + INTERVAL 2 MONTH]) AS m FROM test)
SELECT p.product_id, CAST(months.m AS DATE) AS month_start,
       CAST(coalesce((SELECT sum(quantity) FROM kept k WHERE k.product_id = p.product_id AND k.m = months.m), 0) AS BIGINT) AS units,
       coalesce(CAST((SELECT sum(quantity) FROM before b WHERE b.product_id = p.product_id) AS DOUBLE)
           * (SELECT sum(quantity) FROM before b WHERE b.m = months.m - INTERVAL 12 MONTH)
           / (SELECT sum(quantity) FROM before), 0) AS forecast_units
FROM dim_products p CROSS JOIN months
