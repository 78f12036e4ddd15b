-- Customers with every place their address matches.
WITH places AS (
    SELECT city_id, array_to_string(list_transform(regexp_extract_all(lower(trim(city_name)), '[\p{L}\p{N}'']+|[^\p{L}\p{N}'']'), lambda t: upper(t[1]) || t[2:]), '') AS city, upper(state_abbr) AS state, lat, lon
    FROM (SELECT *, row_number() OVER (PARTITION BY array_to_string(list_transform(regexp_extract_all(lower(city_name), '[\p{L}\p{N}'']+|[^\p{L}\p{N}'']'), lambda t: upper(t[1]) || t[2:]), ''), upper(state_abbr) ORDER BY city_id) AS rn FROM us_cities)
    WHERE rn = 1
), cust AS (
    SELECT d.customer_id, d.first_name, d.last_name, d.email, p.city, p.state, p.city_id, p.lat, p.lon
    FROM customer_data d
    JOIN customer_address a ON a.customer_id = d.customer_id
    JOIN places p
      ON array_to_string(list_transform(regexp_extract_all(lower(trim(a.customer_city)), '[\p{L}\p{N}'']+|[^\p{L}\p{N}'']'), lambda t: upper(t[1]) || t[2:]), '') = p.city
     AND upper(a.customer_state) = p.state
)
SELECT customer_id, first_name, last_name, email, city, state, city_id, lat, lon FROM cust
