-- Reference result of orphan_order_items, appended to the star_model.sql prelude.
SELECT * FROM orphan_order_items
