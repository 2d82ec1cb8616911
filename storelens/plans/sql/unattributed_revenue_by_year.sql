-- Reference result of unattributed_revenue_by_year, appended to the star_model.sql prelude.
live AS (SELECT * FROM fact_orders WHERE order_status IS NULL OR order_status <> 'Cancelled')
SELECT CAST(year(o.order_date) AS INTEGER) AS order_year, CAST(sum(o.order_total) AS DECIMAL(28,2)) AS total_revenue,
       CAST(sum(o.order_total) FILTER (WHERE o.customer_id = 'UNKNOWN' AND c.customer_id IS NOT NULL) AS DECIMAL(28,2)) AS unattributed_revenue,
       CASE WHEN sum(o.order_total) <> 0 THEN
           CAST(sum(o.order_total) FILTER (WHERE o.customer_id = 'UNKNOWN' AND c.customer_id IS NOT NULL) AS DOUBLE)
           / CAST(sum(o.order_total) AS DOUBLE) END AS unattributed_revenue_pct
FROM live o LEFT JOIN dim_customers c ON o.customer_id = c.customer_id
GROUP BY 1
