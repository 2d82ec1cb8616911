-- Reference result of quarantine_products, appended to the star_model.sql prelude.
SELECT * FROM quarantine_products
