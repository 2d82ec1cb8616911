-- Reference result of executive_measures_with_totals, appended to the star_model.sql prelude.
live AS (
    SELECT o.order_date, o.order_total, o.customer_id = 'UNKNOWN' AND c.customer_id IS NOT NULL AS placeholder
    FROM fact_orders o LEFT JOIN dim_customers c ON o.customer_id = c.customer_id
    WHERE o.order_status IS NULL OR o.order_status <> 'Cancelled'
),
periods AS (
    SELECT 'month' AS grain, month_start AS first_day, CAST(month_start + INTERVAL 1 MONTH AS DATE) AS next_day FROM calendar_months
    UNION ALL SELECT 'year', make_date(year, 1, 1), make_date(year + 1, 1, 1) FROM calendar_years
    UNION ALL SELECT 'total', first_day, CAST(last_day + INTERVAL 1 DAY AS DATE) FROM date_bounds
),
prior AS (
    SELECT p.grain, p.first_day, sum(l.order_total) AS rev_py
    FROM periods p JOIN live l ON date_trunc('month', l.order_date) + INTERVAL 12 MONTH >= p.first_day
                              AND date_trunc('month', l.order_date) + INTERVAL 12 MONTH < p.next_day
    GROUP BY 1, 2
),
recent AS (
    SELECT p.grain, p.first_day, CAST(sum(l.order_total) AS DOUBLE) / count(DISTINCT l.order_date) AS avg_3m
    FROM periods p JOIN live l ON l.order_date >= p.next_day - INTERVAL 3 MONTH AND l.order_date < p.next_day
    GROUP BY 1, 2
),
sums AS (
    SELECT p.grain, p.first_day, sum(l.order_total) AS rev, count(l.order_date) AS n,
           sum(l.order_total) FILTER (WHERE l.placeholder) AS unattributed
    FROM periods p LEFT JOIN live l ON l.order_date >= p.first_day AND l.order_date < p.next_day
    GROUP BY 1, 2
)
SELECT s.grain, CASE WHEN s.grain <> 'total' THEN s.first_day END AS period_start, CAST(rev AS DECIMAL(28,2)) AS total_revenue,
       CAST(nullif(n, 0) AS BIGINT) AS total_orders, CAST(rev AS DOUBLE) / nullif(n, 0) AS aov,
       CAST(rev_py AS DECIMAL(28,2)) AS revenue_py,
       CASE WHEN rev_py <> 0 THEN CAST(coalesce(rev, 0) - rev_py AS DOUBLE) / CAST(rev_py AS DOUBLE) END AS revenue_yoy_pct,
       avg_3m AS revenue_3m_avg, CAST(unattributed AS DECIMAL(28,2)) AS unattributed_revenue,
       CASE WHEN rev <> 0 THEN CAST(unattributed AS DOUBLE) / CAST(rev AS DOUBLE) END AS unattributed_revenue_pct
FROM sums s
LEFT JOIN prior p ON p.grain = s.grain AND p.first_day = s.first_day
LEFT JOIN recent r ON r.grain = s.grain AND r.first_day = s.first_day
WHERE rev IS NOT NULL OR rev_py IS NOT NULL OR avg_3m IS NOT NULL
