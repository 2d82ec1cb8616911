-- Reference result of monthly_cancel_return, appended to the star_model.sql prelude.
per_month AS (
    SELECT strftime(order_date, '%Y-%m') AS order_month, count(*) AS total_orders,
           count(*) FILTER (WHERE order_status = 'Cancelled') AS cancelled,
           count(*) FILTER (WHERE order_status = 'Returned') AS returned
    FROM fact_orders GROUP BY 1
)
SELECT order_month, CAST(total_orders AS BIGINT) AS total_orders, CAST(cancelled AS BIGINT) AS cancelled_orders,
       CAST(returned AS BIGINT) AS returned_orders,
       CASE WHEN CAST(total_orders AS HUGEINT) <> 0 THEN CAST(sign((CAST(cancelled * 100 AS HUGEINT) * 100)) * sign(CAST(total_orders AS HUGEINT)) * ((2 * abs((CAST(cancelled * 100 AS HUGEINT) * 100)) + abs(CAST(total_orders AS HUGEINT))) // (2 * abs(CAST(total_orders AS HUGEINT)))) AS DOUBLE) / 100.0 END AS cancellation_rate_pct,
       CASE WHEN CAST(total_orders AS HUGEINT) <> 0 THEN CAST(sign((CAST(returned * 100 AS HUGEINT) * 100)) * sign(CAST(total_orders AS HUGEINT)) * ((2 * abs((CAST(returned * 100 AS HUGEINT) * 100)) + abs(CAST(total_orders AS HUGEINT))) // (2 * abs(CAST(total_orders AS HUGEINT)))) AS DOUBLE) / 100.0 END AS return_rate_pct
FROM per_month
