-- Reference result of overall_cancel_return, appended to the star_model.sql prelude.
totals AS (
    SELECT count(*) AS total_orders,
           count(*) FILTER (WHERE order_status IN ('Cancelled', 'Returned')) AS hit
    FROM fact_orders
)
SELECT CAST(total_orders AS BIGINT) AS total_orders, CAST(hit AS BIGINT) AS cancelled_or_returned,
       CASE WHEN CAST(total_orders AS HUGEINT) <> 0 THEN CAST(sign((CAST(hit * 100 AS HUGEINT) * 100)) * sign(CAST(total_orders AS HUGEINT)) * ((2 * abs((CAST(hit * 100 AS HUGEINT) * 100)) + abs(CAST(total_orders AS HUGEINT))) // (2 * abs(CAST(total_orders AS HUGEINT)))) AS DOUBLE) / 100.0 END AS overall_rate_pct
FROM totals
