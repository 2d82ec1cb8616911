-- Reference result of tickets_by_resolved_month, appended to the star_model.sql prelude.
SELECT strftime(resolved_date, '%Y-%m') AS resolved_month, CAST(count(*) AS BIGINT) AS total_tickets,
       CAST(sum(satisfaction_score) AS DOUBLE) / count(satisfaction_score) AS avg_satisfaction,
       CAST(sum(datediff('day', opened_date, resolved_date)) AS DOUBLE) / count(*) AS avg_resolution_days
FROM fact_support_tickets WHERE resolved_date IS NOT NULL GROUP BY 1
