-- Reference result of pareto_concentration, appended to the star_model.sql prelude.
per_customer AS (
    SELECT customer_id, sum(order_total) AS revenue FROM fact_orders
    WHERE order_status <> 'Cancelled' GROUP BY 1
),
cumulative AS (
    SELECT revenue, sum(revenue) OVER (ORDER BY revenue DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
           sum(revenue) OVER () AS total
    FROM per_customer
),
counted AS (
    SELECT count(*) FILTER (WHERE running * 5 <= total * 4) AS within, count(*) AS customers FROM cumulative
)
SELECT CASE WHEN CAST(customers AS HUGEINT) <> 0 THEN CAST(sign((CAST(within * 100 AS HUGEINT) * 10)) * sign(CAST(customers AS HUGEINT)) * ((2 * abs((CAST(within * 100 AS HUGEINT) * 10)) + abs(CAST(customers AS HUGEINT))) // (2 * abs(CAST(customers AS HUGEINT)))) AS DOUBLE) / 10.0 END AS pct_customers_driving_80pct_revenue FROM counted
