-- Reference result of dedupe_customers: the surviving cleaned row per customer id.
SELECT * EXCLUDE (rn) FROM customers_ranked WHERE rn = 1
