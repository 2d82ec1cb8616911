-- Reference result of customer_history, appended to the star_model.sql prelude.
exported AS (
    SELECT * EXCLUDE (rn) REPLACE (coalesce(customer_segment, 'Unknown') AS customer_segment) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY customer_id, exported_at
            ORDER BY signup_date DESC NULLS LAST, first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, gender ASC NULLS FIRST,
                     country ASC NULLS FIRST, customer_segment ASC NULLS FIRST, acquisition_channel_key ASC NULLS FIRST) AS rn
        FROM customers_std WHERE customer_id IS NOT NULL)
    WHERE rn = 1
),
described AS (
    SELECT *, row(first_name, last_name, gender, country, customer_segment, acquisition_channel_key, signup_date) AS shown FROM exported
),
compared AS (SELECT *, row_number() OVER w AS place, lag(shown) OVER w AS before FROM described WINDOW w AS (PARTITION BY customer_id ORDER BY exported_at)),
versions AS (
    SELECT *, lead(exported_at) OVER w AS valid_to, row_number() OVER w AS version
    FROM compared WHERE place = 1 OR shown IS DISTINCT FROM before
    WINDOW w AS (PARTITION BY customer_id ORDER BY exported_at)
),
placed AS (
    SELECT o.order_id, o.order_total, o.customer_id, coalesce(max(v.version) FILTER (CAST(v.exported_at AS DATE) <= o.order_date), 1) AS version
    FROM fact_orders o JOIN versions v ON v.customer_id = o.customer_id
    WHERE o.order_status IS NULL OR o.order_status <> 'Cancelled'
    GROUP BY 1, 2, 3
),
sums AS (SELECT customer_id, version, count(*) AS n, sum(order_total) AS revenue FROM placed GROUP BY 1, 2)
SELECT v.customer_id, v.exported_at AS valid_from, v.valid_to, v.first_name, v.last_name, v.gender, v.country, v.customer_segment,
       v.acquisition_channel_key, v.signup_date, coalesce(s.n, 0) AS live_orders, CAST(coalesce(s.revenue, 0) AS DECIMAL(28,2)) AS live_revenue
FROM versions v LEFT JOIN sums s ON s.customer_id = v.customer_id AND s.version = v.version
