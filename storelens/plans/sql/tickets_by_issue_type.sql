-- Reference result of tickets_by_issue_type, appended to the star_model.sql prelude.
days AS (
    SELECT issue_type, satisfaction_score, datediff('day', opened_date, resolved_date) AS d FROM fact_support_tickets
),
per_type AS (
    SELECT issue_type, count(*) AS ticket_count, sum(satisfaction_score) AS s, count(satisfaction_score) AS k,
           sum(d) AS ds, count(d) AS dn
    FROM days GROUP BY 1
)
SELECT issue_type, CAST(ticket_count AS BIGINT) AS ticket_count, CAST(s AS DOUBLE) / k AS avg_satisfaction,
       CASE WHEN dn > 0 THEN CAST(sign(ds) * (abs(ds) // dn) AS BIGINT) END AS avg_resolution_days
FROM per_type
