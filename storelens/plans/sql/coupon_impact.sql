-- Reference result of coupon_impact, appended to the star_model.sql prelude.
flagged AS (
    SELECT CASE WHEN coupon_code IS NULL OR coupon_code = 'No Coupon' THEN 'No Coupon' ELSE 'Coupon Used' END AS coupon_flag,
           order_id, order_total
    FROM fact_orders WHERE order_status NOT IN ('Cancelled', 'Returned')
)
SELECT coupon_flag, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
       CAST(sum(order_total) AS DECIMAL(28,2)) AS revenue,
       CAST(sum(order_total) AS DOUBLE) / count(*) AS avg_order_value
FROM flagged GROUP BY 1
