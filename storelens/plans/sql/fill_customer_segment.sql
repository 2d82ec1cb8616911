-- Reference result of fill_customer_segment: deduplicated customers with a NULL segment shown as Unknown.
SELECT * FROM dim_customers
