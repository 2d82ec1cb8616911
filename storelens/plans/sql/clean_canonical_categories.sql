-- Reference result of clean_canonical_categories: products with canonical category spellings.
SELECT * FROM products_std
