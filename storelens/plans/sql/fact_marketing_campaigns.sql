-- Reference result of fact_marketing_campaigns, appended to the star_model.sql prelude.
SELECT * FROM fact_marketing_campaigns
