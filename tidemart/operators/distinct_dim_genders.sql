-- Distinct merged genders of the customer dimension.
SELECT DISTINCT gender FROM customer_joined
