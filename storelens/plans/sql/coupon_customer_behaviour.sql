-- Reference result of coupon_customer_behaviour, appended to the star_model.sql prelude.
placed AS (
    SELECT *, coupon_code <> 'No Coupon' AS used, row_number() OVER w AS place, order_date - lag(order_date) OVER w AS gap
    FROM fact_orders WHERE order_status NOT IN ('Cancelled', 'Returned') AND customer_id <> 'UNKNOWN'
    WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)
),
staged AS (SELECT *, min(place) FILTER (used) OVER (PARTITION BY customer_id) AS coupon FROM placed)
SELECT CASE WHEN coupon IS NULL THEN 'never' WHEN coupon = 1 THEN 'first order' ELSE 'later' END AS customer_group,
       CASE WHEN used THEN 'coupon' WHEN place > coupon THEN 'after' ELSE 'before' END AS stage,
       count(DISTINCT customer_id) AS customers, count(*) AS orders, CAST(sum(order_total) AS DECIMAL(28,2)) AS revenue,
       CAST(sum(order_total) AS DOUBLE) / count(*) AS avg_order_value, avg(gap) AS avg_gap_days
FROM staged GROUP BY 1, 2
