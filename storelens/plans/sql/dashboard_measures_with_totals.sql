-- Reference result of dashboard_measures_with_totals, appended to the star_model.sql prelude.
periods AS (
    SELECT 'quarter' AS grain, month_start AS first_day, CAST(month_start + INTERVAL 3 MONTH AS DATE) AS next_day
    FROM calendar_months WHERE month(month_start) IN (1, 4, 7, 10)
    UNION ALL SELECT 'year', make_date(year, 1, 1), make_date(year + 1, 1, 1) FROM calendar_years
    UNION ALL SELECT 'total', first_day, CAST(last_day + INTERVAL 1 DAY AS DATE) FROM date_bounds
),
orders_flagged AS (
    SELECT o.*, o.order_status IS DISTINCT FROM 'Cancelled' AS live,
           o.customer_id = 'UNKNOWN' AND c.customer_id IS NOT NULL AS placeholder
    FROM fact_orders o LEFT JOIN dim_customers c ON o.customer_id = c.customer_id
),
o AS (
    SELECT p.grain, p.first_day, count(*) AS n, CAST(sum(order_total) FILTER (WHERE live) AS DOUBLE) AS rev,
           nullif(count(*) FILTER (WHERE live), 0) AS live_n,
           CAST(sum(order_total) FILTER (WHERE live AND placeholder) AS DOUBLE) AS unattributed,
           CAST(avg(order_total) FILTER (WHERE live AND coupon_code NOT IN ('', 'No Coupon')) AS DOUBLE) AS aov_coupon_used,
           CAST(avg(order_total) FILTER (WHERE live AND coupon_code = 'No Coupon') AS DOUBLE) AS aov_no_coupon,
           nullif(count(*) FILTER (WHERE order_status = 'Cancelled'), 0) AS cancelled,
           nullif(count(*) FILTER (WHERE order_status = 'Returned'), 0) AS returned
    FROM periods p JOIN orders_flagged x ON p.grain = 'total' OR (x.order_date >= p.first_day AND x.order_date < p.next_day)
    GROUP BY 1, 2
),
recent AS (
    SELECT p.grain, p.first_day, CAST(sum(x.order_total) AS DOUBLE) / count(DISTINCT x.order_date) AS avg_3m
    FROM periods p JOIN orders_flagged x ON x.live AND x.order_date >= p.next_day - INTERVAL 3 MONTH AND x.order_date < p.next_day
    GROUP BY 1, 2
),
lines AS (
    SELECT i.line_total, i.quantity * q.cost_price AS cost, i.quantity * q.list_price AS gross, o.order_date
    FROM fact_order_items i LEFT JOIN fact_orders o ON i.order_id = o.order_id LEFT JOIN dim_products q ON i.product_id = q.product_id
    WHERE o.order_status IS NULL OR o.order_status NOT IN ('Cancelled', 'Returned')
),
l AS (
    SELECT p.grain, p.first_day, CAST(sum(line_total) AS DOUBLE) AS revenue, CAST(sum(cost) AS DOUBLE) AS cost, CAST(sum(gross) AS DOUBLE) AS gross
    FROM periods p JOIN lines x ON p.grain = 'total' OR (x.order_date >= p.first_day AND x.order_date < p.next_day)
    GROUP BY 1, 2
),
c AS (
    SELECT p.grain, p.first_day, CAST(sum(budget_usd) AS DOUBLE) AS spend
    FROM periods p JOIN fact_marketing_campaigns x ON p.grain = 'total' OR (x.start_date >= p.first_day AND x.start_date < p.next_day)
    GROUP BY 1, 2
),
w AS (
    SELECT p.grain, p.first_day, CAST(sum(sessions) AS DOUBLE) AS sessions, CAST(avg(bounce_rate) AS DOUBLE) AS bounce
    FROM periods p JOIN fact_website_traffic x ON p.grain = 'total' OR (x.traffic_date >= p.first_day AND x.traffic_date < p.next_day)
    GROUP BY 1, 2
),
t AS (
    SELECT p.grain, p.first_day, count(*) AS n, CAST(avg(satisfaction_score) AS DOUBLE) AS satisfaction,
           avg(resolved_date - opened_date) AS days
    FROM periods p JOIN fact_support_tickets x ON p.grain = 'total' OR (x.opened_date >= p.first_day AND x.opened_date < p.next_day)
    GROUP BY 1, 2
),
customers AS (
    SELECT count(DISTINCT customer_id) + CAST(count(*) > count(customer_id) AS INTEGER) AS n FROM dim_customers
),
wide AS (
    SELECT p.grain, CASE WHEN p.grain <> 'total' THEN p.first_day END AS period_start,
           o.rev AS total_revenue, CAST(o.live_n AS DOUBLE) AS total_orders, o.rev / o.live_n AS aov, r.avg_3m AS revenue_3m_avg,
           o.unattributed AS unattributed_revenue, o.unattributed / nullif(o.rev, 0) AS unattributed_revenue_pct,
           c.spend AS total_spend, CAST(nullif(k.n, 0) AS DOUBLE) AS customers_acquired, c.spend / nullif(k.n, 0) AS blended_cac,
           o.rev / nullif(c.spend, 0) AS blended_roas, w.sessions AS total_sessions, o.live_n / nullif(w.sessions, 0) AS conversion_rate,
           w.bounce AS avg_bounce_rate, l.revenue AS merch_revenue, l.cost AS merch_cost,
           CASE WHEN l.revenue IS NOT NULL OR l.cost IS NOT NULL THEN coalesce(l.revenue, 0) - coalesce(l.cost, 0) END AS gross_profit,
           CASE WHEN l.revenue <> 0 THEN (l.revenue - coalesce(l.cost, 0)) / l.revenue END AS margin_pct, l.gross AS gross_revenue,
           CASE WHEN l.revenue IS NOT NULL OR l.gross IS NOT NULL THEN coalesce(l.gross, 0) - coalesce(l.revenue, 0) END AS discount_amount,
           CASE WHEN l.gross <> 0 THEN (l.gross - coalesce(l.revenue, 0)) / l.gross END AS discount_pct,
           o.aov_coupon_used, o.aov_no_coupon, CAST(o.cancelled AS DOUBLE) / o.n AS cancellation_rate, CAST(o.returned AS DOUBLE) / o.n AS return_rate,
           CASE WHEN o.cancelled IS NOT NULL OR o.returned IS NOT NULL
                THEN CAST(coalesce(o.cancelled, 0) + coalesce(o.returned, 0) AS DOUBLE) / o.n END AS cancel_return_rate,
           CAST(t.n AS DOUBLE) AS total_tickets, t.satisfaction AS avg_satisfaction, t.days AS avg_resolution_days, CAST(t.n AS DOUBLE) / o.n AS ticket_rate
    FROM periods p CROSS JOIN customers k
    LEFT JOIN o ON o.grain = p.grain AND o.first_day = p.first_day
    LEFT JOIN recent r ON r.grain = p.grain AND r.first_day = p.first_day
    LEFT JOIN l ON l.grain = p.grain AND l.first_day = p.first_day
    LEFT JOIN c ON c.grain = p.grain AND c.first_day = p.first_day
    LEFT JOIN w ON w.grain = p.grain AND w.first_day = p.first_day
    LEFT JOIN t ON t.grain = p.grain AND t.first_day = p.first_day
),
long AS (UNPIVOT wide ON COLUMNS(* EXCLUDE (grain, period_start)) INTO NAME measure VALUE value)
SELECT grain, period_start, measure, value FROM long
