-- Reference result of fact_order_items, appended to the star_model.sql prelude.
SELECT * FROM fact_order_items
