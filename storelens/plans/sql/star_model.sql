-- The cleaned star schema as common table expressions over the raw exports
-- (raw_customers, raw_products, raw_orders, raw_order_items, raw_campaigns,
-- raw_web_traffic, raw_tickets, channel_lookup). Every reference query below
-- is appended to this prelude. DuckDB dialect.
customers_std AS (
    SELECT * REPLACE (upper(substr(trim(gender), 1, 1)) || lower(substr(trim(gender), 2)) AS gender)
    FROM raw_customers
),
customers_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id
        ORDER BY signup_date DESC NULLS LAST, first_name ASC NULLS FIRST, last_name ASC NULLS FIRST,
                 gender ASC NULLS FIRST, country ASC NULLS FIRST, customer_segment ASC NULLS FIRST,
                 acquisition_channel_key ASC NULLS FIRST, exported_at ASC NULLS FIRST) AS rn
    FROM customers_std
),
dim_customers_full AS (
    SELECT customer_id, first_name, last_name, gender, country,
           coalesce(customer_segment, 'Unknown') AS customer_segment,
           acquisition_channel_key, signup_date,
           customer_segment IS NULL AS segment_was_null
    FROM customers_ranked WHERE rn = 1
),
dim_customers AS (
    SELECT customer_id, first_name, last_name, gender, country, customer_segment,
           acquisition_channel_key, signup_date
    FROM dim_customers_full
),
category_spellings AS (
    SELECT trim(category) AS spelling, count(*) AS n FROM raw_products WHERE category IS NOT NULL GROUP BY 1
),
category_map AS (
    SELECT lower(spelling) AS fold, spelling AS canonical FROM (
        SELECT *, row_number() OVER (PARTITION BY lower(spelling) ORDER BY n DESC, spelling ASC) AS rn
        FROM category_spellings) WHERE rn = 1
),
sub_category_spellings AS (
    SELECT trim(sub_category) AS spelling, count(*) AS n FROM raw_products WHERE sub_category IS NOT NULL GROUP BY 1
),
sub_category_map AS (
    SELECT lower(spelling) AS fold, spelling AS canonical FROM (
        SELECT *, row_number() OVER (PARTITION BY lower(spelling) ORDER BY n DESC, spelling ASC) AS rn
        FROM sub_category_spellings) WHERE rn = 1
),
products_std AS (
    SELECT p.* REPLACE (coalesce(cm.canonical, trim(p.category)) AS category,
                        coalesce(sm.canonical, trim(p.sub_category)) AS sub_category)
    FROM raw_products p
    LEFT JOIN category_map cm ON lower(trim(p.category)) = cm.fold
    LEFT JOIN sub_category_map sm ON lower(trim(p.sub_category)) = sm.fold
),
products_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY product_id
        ORDER BY launch_date DESC NULLS LAST, product_name ASC NULLS FIRST, category ASC NULLS FIRST,
                 sub_category ASC NULLS FIRST, brand ASC NULLS FIRST, cost_price ASC NULLS FIRST,
                 list_price ASC NULLS FIRST) AS rn
    FROM products_std
),
dim_products AS (
    SELECT product_id, product_name, category, sub_category, brand, cost_price, list_price, launch_date
    FROM products_ranked WHERE rn = 1
),
orders_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY order_date DESC NULLS LAST, customer_id ASC NULLS FIRST, order_status ASC NULLS FIRST,
                 order_total ASC NULLS FIRST, delivery_days ASC NULLS FIRST, coupon_code ASC NULLS FIRST,
                 payment_method ASC NULLS FIRST, loaded_at ASC NULLS FIRST) AS rn
    FROM raw_orders
),
fact_orders_full AS (
    SELECT order_id, customer_id, CAST(order_date AS DATE) AS order_date, order_status, order_total,
           delivery_days, coalesce(coupon_code, 'No Coupon') AS coupon_code, payment_method,
           coupon_code IS NULL AS coupon_was_null
    FROM orders_ranked WHERE rn = 1
),
fact_orders AS (
    SELECT order_id, customer_id, order_date, order_status, order_total, delivery_days, coupon_code, payment_method
    FROM fact_orders_full
),
fact_order_items AS (
    SELECT order_id, product_id, quantity, unit_price, line_discount_pct, line_total
    FROM raw_order_items WHERE NOT coalesce(quantity <= 0 OR unit_price <= 0, false)
),
quarantine_order_items AS (
    SELECT order_id, product_id, quantity, unit_price, line_discount_pct, line_total
    FROM raw_order_items WHERE coalesce(quantity <= 0 OR unit_price <= 0, false)
),
quarantine_products AS (
    SELECT * FROM dim_products WHERE coalesce(cost_price < 0 OR list_price <= 0, false)
),
fact_support_tickets AS (
    SELECT ticket_id, order_id, customer_id, channel_key, issue_type, opened_date, resolved_date, satisfaction_score
    FROM raw_tickets
),
fact_marketing_campaigns AS (
    SELECT campaign_id, channel_key, budget_usd, clicks, impressions, start_date, end_date FROM raw_campaigns
),
fact_website_traffic AS (
    SELECT traffic_row_id, traffic_date, channel_key, device, sessions, bounce_rate, avg_session_duration_sec
    FROM raw_web_traffic
),
dim_channel AS (SELECT DISTINCT channel_key, channel FROM channel_lookup),
orphan_order_items AS (
    SELECT i.* FROM fact_order_items i
    WHERE NOT EXISTS (SELECT 1 FROM fact_orders o WHERE o.order_id = i.order_id)
),
orphan_tickets AS (
    SELECT t.* FROM fact_support_tickets t
    WHERE t.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fact_orders o WHERE o.order_id = t.order_id)
),
all_fact_dates AS (
    SELECT order_date AS d FROM fact_orders
    UNION ALL SELECT start_date FROM raw_campaigns
    UNION ALL SELECT end_date FROM raw_campaigns
    UNION ALL SELECT traffic_date FROM raw_web_traffic
    UNION ALL SELECT opened_date FROM raw_tickets
    UNION ALL SELECT resolved_date FROM raw_tickets
),
date_bounds AS (
    SELECT make_date(year(min(d)), 1, 1) AS first_day, make_date(year(max(d)), 12, 31) AS last_day
    FROM all_fact_dates HAVING min(d) IS NOT NULL
),
dim_date AS (
    SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month_number,
           strftime(date, '%B') AS month_name
    FROM (SELECT CAST(unnest(generate_series(CAST(first_day AS TIMESTAMP), CAST(last_day AS TIMESTAMP),
                                             INTERVAL 1 DAY)) AS DATE) AS date FROM date_bounds)
),
calendar_months AS (
    SELECT CAST(unnest(generate_series(CAST(first_day AS TIMESTAMP), CAST(last_day AS TIMESTAMP),
                                       INTERVAL 1 MONTH)) AS DATE) AS month_start FROM date_bounds
),
calendar_years AS (
    SELECT CAST(unnest(generate_series(year(first_day), year(last_day))) AS INTEGER) AS year FROM date_bounds
)
