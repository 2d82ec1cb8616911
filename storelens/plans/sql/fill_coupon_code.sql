-- Reference result of fill_coupon_code: deduplicated orders with a NULL coupon shown as No Coupon.
SELECT * EXCLUDE (rn) REPLACE (coalesce(coupon_code, 'No Coupon') AS coupon_code) FROM orders_ranked WHERE rn = 1
