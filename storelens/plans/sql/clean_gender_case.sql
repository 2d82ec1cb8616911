-- Reference result of clean_gender_case: customers with gender in sentence case.
SELECT * FROM customers_std
