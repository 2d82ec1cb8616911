-- Reference result of campaign_cac_roas, appended to the star_model.sql prelude.
runs AS (
    SELECT *, greatest(start_date, coalesce(end_date, (SELECT max(signup_date) FROM dim_customers))) AS last_day FROM fact_marketing_campaigns
),
weighted AS (SELECT *, greatest(clicks, 0) / (last_day - start_date + 1) AS w FROM runs),
spent AS (SELECT customer_id, sum(order_total) AS revenue FROM fact_orders WHERE order_status IS NULL OR order_status <> 'Cancelled' GROUP BY 1),
people AS (
    SELECT row_number() OVER () AS person, c.acquisition_channel_key AS channel_key, c.signup_date, CAST(coalesce(s.revenue, 0) AS DOUBLE) AS revenue
    FROM dim_customers c LEFT JOIN spent s ON s.customer_id = c.customer_id
),
shares AS (
    SELECT p.*, w.campaign_id, w.w / sum(w.w) OVER (PARTITION BY p.person) AS share
    FROM people p JOIN weighted w ON w.channel_key = p.channel_key AND p.signup_date BETWEEN w.start_date AND w.last_day AND w.w > 0
),
credited AS (SELECT campaign_id, sum(share) AS customers, sum(share * revenue) AS revenue FROM shares GROUP BY 1),
rows_ AS (
    SELECT r.campaign_id, r.channel_key, r.budget_usd AS spend, coalesce(c.customers, 0) AS customers, coalesce(c.revenue, 0) AS revenue
    FROM runs r LEFT JOIN credited c ON c.campaign_id = r.campaign_id
    UNION ALL
    SELECT NULL, channel_key, NULL, count(*), sum(revenue) FROM people WHERE person NOT IN (SELECT person FROM shares) GROUP BY channel_key
)
SELECT campaign_id, channel_key, CAST(spend AS DECIMAL(28,2)) AS spend, CAST(customers AS DOUBLE) AS customers, revenue,
       CASE WHEN customers <> 0 THEN CAST(spend AS DOUBLE) / customers END AS cac,
       CASE WHEN spend <> 0 THEN revenue / CAST(spend AS DOUBLE) END AS roas
FROM rows_
