-- Reference result of dedupe_orders: the surviving raw row per order id.
SELECT * EXCLUDE (rn) FROM orders_ranked WHERE rn = 1
