-- Reference result of dim_products, appended to the star_model.sql prelude.
SELECT * FROM dim_products
