-- Reference result of orphan_tickets, appended to the star_model.sql prelude.
SELECT * FROM orphan_tickets
