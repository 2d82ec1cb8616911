-- Reference result of ticket_measures_by_issue_type, appended to the star_model.sql prelude.
SELECT issue_type, CAST(count(*) AS BIGINT) AS total_tickets,
       CAST(sum(satisfaction_score) AS DOUBLE) / count(satisfaction_score) AS avg_satisfaction,
       CAST(sum(datediff('day', opened_date, resolved_date)) AS DOUBLE) / count(resolved_date) AS avg_resolution_days
FROM fact_support_tickets GROUP BY 1
