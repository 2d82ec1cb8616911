-- Reference result of coupon_aov_by_year, appended to the star_model.sql prelude.
live AS (SELECT * FROM fact_orders WHERE order_status IS NULL OR order_status <> 'Cancelled')
SELECT CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(sum(order_total) FILTER (WHERE coupon_code IS NOT NULL AND coupon_code <> '' AND coupon_code <> 'No Coupon') AS DOUBLE)
           / count(DISTINCT order_id) FILTER (WHERE coupon_code IS NOT NULL AND coupon_code <> '' AND coupon_code <> 'No Coupon') AS aov_coupon_used,
       CAST(sum(order_total) FILTER (WHERE coupon_code = 'No Coupon') AS DOUBLE)
           / count(DISTINCT order_id) FILTER (WHERE coupon_code = 'No Coupon') AS aov_no_coupon
FROM live GROUP BY 1
