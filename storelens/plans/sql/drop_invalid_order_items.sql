-- Reference result of drop_invalid_order_items: order lines with positive quantity and price.
SELECT * FROM fact_order_items
