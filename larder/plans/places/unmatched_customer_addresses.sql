-- Customers and address rows that cannot be placed, with the reason.
WITH places AS (
    SELECT city_id, array_to_string(list_transform(regexp_extract_all(lower(trim(city_name)), '[\p{L}\p{N}'']+|[^\p{L}\p{N}'']'), lambda t: upper(t[1]) || t[2:]), '') AS city, upper(state_abbr) AS state, lat, lon
    FROM (SELECT *, row_number() OVER (PARTITION BY array_to_string(list_transform(regexp_extract_all(lower(city_name), '[\p{L}\p{N}'']+|[^\p{L}\p{N}'']'), lambda t: upper(t[1]) || t[2:]), ''), upper(state_abbr) ORDER BY city_id) AS rn FROM us_cities)
    WHERE rn = 1
)
SELECT d.customer_id, NULL::VARCHAR AS customer_city, NULL::VARCHAR AS customer_state, 'no_address' AS reason
FROM customer_data d WHERE d.customer_id NOT IN (SELECT customer_id FROM customer_address WHERE customer_id IS NOT NULL)
UNION ALL
SELECT a.customer_id, a.customer_city, a.customer_state,
       CASE WHEN a.customer_id NOT IN (SELECT customer_id FROM customer_data) THEN 'unknown_customer'
            WHEN a.customer_city IS NULL OR a.customer_state IS NULL THEN 'missing_field'
            ELSE 'unknown_city' END
FROM customer_address a
WHERE a.customer_id NOT IN (SELECT customer_id FROM customer_data)
   OR NOT EXISTS (SELECT 1 FROM places p
                  WHERE p.city = array_to_string(list_transform(regexp_extract_all(lower(trim(a.customer_city)), '[\p{L}\p{N}'']+|[^\p{L}\p{N}'']'), lambda t: upper(t[1]) || t[2:]), '')
                    AND p.state = upper(a.customer_state))
