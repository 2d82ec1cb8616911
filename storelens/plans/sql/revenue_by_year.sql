-- Reference result of revenue_by_year, appended to the star_model.sql prelude.
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(sum(order_total) AS DECIMAL(28,2)) AS total_revenue,
       CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders
FROM fact_orders WHERE order_status <> 'Cancelled' GROUP BY 1
