-- Reference result of traffic_by_device, appended to the star_model.sql prelude.
SELECT device, CAST(count(*) AS BIGINT) AS traffic_rows, CAST(sum(sessions) AS BIGINT) AS total_sessions,
       CAST(sum(bounce_rate) AS DOUBLE) / count(bounce_rate) AS avg_bounce_rate
FROM fact_website_traffic GROUP BY 1
