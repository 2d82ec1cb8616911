-- Reference result of fact_website_traffic, appended to the star_model.sql prelude.
SELECT * FROM fact_website_traffic
