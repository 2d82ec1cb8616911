-- Reference result of quarantine_order_items, appended to the star_model.sql prelude.
SELECT * FROM quarantine_order_items
