-- Reference result of ticket_backlog_by_month, appended to the star_model.sql prelude.
dates AS (SELECT opened_date AS d FROM fact_support_tickets UNION ALL SELECT resolved_date FROM fact_support_tickets),
months AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(d)), date_trunc('month', max(d)), INTERVAL 1 MONTH)) AS DATE) AS month_start
    FROM dates
),
grid AS (SELECT i.issue_type, m.month_start, last_day(m.month_start) AS month_end
         FROM (SELECT DISTINCT issue_type FROM fact_support_tickets) i CROSS JOIN months m)
SELECT g.issue_type, g.month_start,
       count(*) FILTER (WHERE t.opened_date BETWEEN g.month_start AND g.month_end) AS opened,
       count(*) FILTER (WHERE t.resolved_date BETWEEN g.month_start AND g.month_end) AS resolved,
       count(*) FILTER (WHERE t.opened_date <= g.month_end AND (t.resolved_date IS NULL OR t.resolved_date > g.month_end)) AS open_at_end,
       CAST(avg(t.resolved_date - t.opened_date) FILTER (WHERE t.resolved_date BETWEEN g.month_start AND g.month_end) AS DOUBLE) AS avg_resolution_days,
       CAST(avg(t.satisfaction_score) FILTER (WHERE t.resolved_date BETWEEN g.month_start AND g.month_end) AS DOUBLE) AS avg_satisfaction
FROM grid g JOIN fact_support_tickets t ON t.issue_type IS NOT DISTINCT FROM g.issue_type
GROUP BY 1, 2
