-- Reference result of late_order_restatement, appended to the star_model.sql prelude.
before_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY order_date DESC NULLS LAST, customer_id ASC NULLS FIRST, order_status ASC NULLS FIRST,
                 order_total ASC NULLS FIRST, delivery_days ASC NULLS FIRST, coupon_code ASC NULLS FIRST,
                 payment_method ASC NULLS FIRST, loaded_at ASC NULLS FIRST) AS rn
    FROM raw_orders WHERE loaded_at <= TIMESTAMP '2024-12-31 23:59:59'
),
before_m AS (
    SELECT strftime(CAST(order_date AS DATE), '%Y-%m') AS order_month, sum(order_total) AS rev, count(*) AS n
    FROM before_ranked WHERE rn = 1 AND order_status <> 'Cancelled' GROUP BY 1
),
after_m AS (
    SELECT strftime(order_date, '%Y-%m') AS order_month, sum(order_total) AS rev, count(*) AS n
    FROM fact_orders WHERE order_status <> 'Cancelled' GROUP BY 1
),
both_sides AS (
    SELECT coalesce(b.order_month, a.order_month) AS order_month, b.rev AS rb, a.rev AS ra,
           coalesce(b.n, 0) AS nb, coalesce(a.n, 0) AS na
    FROM before_m b FULL OUTER JOIN after_m a ON a.order_month = b.order_month
)
SELECT order_month, CAST(rb AS DECIMAL(28,2)) AS revenue_before, CAST(ra AS DECIMAL(28,2)) AS revenue_after,
       CAST(nb AS BIGINT) AS orders_before, CAST(na AS BIGINT) AS orders_after,
       CAST(coalesce(ra, 0) - coalesce(rb, 0) AS DECIMAL(28,2)) AS revenue_change
FROM both_sides WHERE rb IS DISTINCT FROM ra OR nb <> na
