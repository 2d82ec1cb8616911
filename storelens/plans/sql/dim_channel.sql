-- Reference result of dim_channel, appended to the star_model.sql prelude.
SELECT * FROM dim_channel
