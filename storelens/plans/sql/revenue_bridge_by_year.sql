-- Reference result of revenue_bridge_by_year, appended to the star_model.sql prelude.
live AS (
    SELECT *, year(order_date) AS y, coalesce(order_status = 'Returned', false) AS back,
           (SELECT sum(line_total) FROM fact_order_items i WHERE i.order_id = o.order_id) AS lines
    FROM fact_orders o WHERE order_status IS NULL OR order_status <> 'Cancelled'
),
years AS (SELECT DISTINCT year(order_date) AS y FROM fact_orders),
steps AS (
    SELECT years.y, sum(order_total) AS total, sum(order_total) FILTER (back) AS returned,
           sum(order_total) FILTER (NOT back AND lines IS NULL) AS empty,
           sum(order_total - lines) FILTER (NOT back) AS gap, sum(lines) FILTER (NOT back) AS merch
    FROM years LEFT JOIN live ON live.y = years.y GROUP BY 1
),
orphans AS (SELECT sum(line_total) AS orphan FROM orphan_order_items HAVING count(*) > 0)
SELECT CAST(y AS INTEGER) AS order_year, CAST(coalesce(total, 0) AS DECIMAL(28,2)) AS total_revenue,
       CAST(coalesce(returned, 0) AS DECIMAL(28,2)) AS returned, CAST(coalesce(empty, 0) AS DECIMAL(28,2)) AS without_lines,
       CAST(coalesce(gap, 0) AS DECIMAL(28,2)) AS header_gap, CAST(0 AS DECIMAL(28,2)) AS orphan_lines,
       CAST(coalesce(merch, 0) AS DECIMAL(28,2)) AS merch_revenue
FROM steps
UNION ALL SELECT NULL, 0, 0, 0, 0, orphan, orphan FROM orphans
