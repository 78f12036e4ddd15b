-- Customers whose address is in one of the listed towns.
SELECT a.customer_id, d.first_name || ' ' || d.last_name AS customer_name, a.customer_city, a.customer_state
FROM customer_address a JOIN customer_data d ON d.customer_id = a.customer_id
WHERE (a.customer_state = 'KY' AND trim(a.customer_city) IN ('Concord', 'Georgetown', 'Ashland'))
   OR (a.customer_state = 'CA' AND trim(a.customer_city) IN ('Oakland', 'Pleasant Hill'))
   OR (a.customer_state = 'TX' AND trim(a.customer_city) IN ('Arlington', 'Brownsville'))
