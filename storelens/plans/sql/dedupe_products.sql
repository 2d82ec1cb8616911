-- Reference result of dedupe_products: the surviving cleaned row per product id.
SELECT * FROM dim_products
