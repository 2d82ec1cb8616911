-- Reference result of fact_support_tickets, appended to the star_model.sql prelude.
SELECT * FROM fact_support_tickets
