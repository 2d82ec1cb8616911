-- Reference result of dim_customers, appended to the star_model.sql prelude.
SELECT * FROM dim_customers
