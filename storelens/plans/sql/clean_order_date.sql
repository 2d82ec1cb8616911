-- Reference result of clean_order_date: the order fact with calendar order dates.
SELECT * FROM fact_orders
