-- Reference result of orders_aov_yoy_by_year, appended to the star_model.sql prelude.
live AS (SELECT * FROM fact_orders WHERE order_status IS NULL OR order_status <> 'Cancelled'),
yearly AS (SELECT year(order_date) AS year, count(DISTINCT order_id) AS n, sum(order_total) AS rev FROM live GROUP BY 1),
grid AS (
    SELECT y.year, cur.n, cur.rev, prior.n AS n_py, prior.rev AS rev_py
    FROM calendar_years y
    LEFT JOIN yearly cur ON cur.year = y.year
    LEFT JOIN yearly prior ON prior.year = y.year - 1
),
vals AS (
    SELECT *, CAST(rev AS DOUBLE) / n AS aov, CAST(rev_py AS DOUBLE) / n_py AS aov_py FROM grid
)
SELECT CAST(year AS INTEGER) AS year, CAST(n AS BIGINT) AS total_orders, CAST(n_py AS BIGINT) AS orders_py,
       CASE WHEN n_py <> 0 THEN CAST(coalesce(n, 0) - n_py AS DOUBLE) / n_py END AS orders_growth,
       aov, aov_py,
       CASE WHEN aov_py <> 0 THEN (coalesce(aov, 0) - aov_py) / aov_py END AS aov_growth
FROM vals WHERE n IS NOT NULL OR n_py IS NOT NULL
