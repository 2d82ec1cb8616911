-- Reference result of fact_orders, appended to the star_model.sql prelude.
SELECT * FROM fact_orders
