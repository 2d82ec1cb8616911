-- Reference result of dim_date, appended to the star_model.sql prelude.
SELECT * FROM dim_date
