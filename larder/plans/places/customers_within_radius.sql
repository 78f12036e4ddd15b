-- Distinct geocoded customers within 50 km of each geocoded supplier.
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
), sup AS (
    SELECT s.supplier_id, s.supplier_name,
           array_to_string(list_transform(regexp_extract_all(lower(trim(s.supplier_city)), '[\p{L}\p{N}'']+|[^\p{L}\p{N}'']'), lambda t: upper(t[1]) || t[2:]), '') AS supplier_city,
           upper(s.supplier_state) AS supplier_state, p.city_id, p.lat, p.lon
    FROM supplier_info s JOIN places p ON s.supplier_city || s.supplier_state = p.city || p.state
),
close AS (
    SELECT DISTINCT supplier_id, customer_id
    FROM (SELECT c.customer_id, s.supplier_id, pow(sin((radians(s.lat) - radians(c.lat)) / 2), 2) + cos(radians(c.lat)) * cos(radians(s.lat)) * pow(sin((radians(s.lon) - radians(c.lon)) / 2), 2) AS h FROM cust c CROSS JOIN sup s)
    WHERE 2 * 6371008.8 * asin(sqrt(CASE WHEN h > 1.0 THEN 1.0 ELSE h END)) <= 50000
)
SELECT s.supplier_id, count(c.customer_id) AS customers
FROM (SELECT DISTINCT supplier_id FROM sup) s LEFT JOIN close c ON c.supplier_id = s.supplier_id
GROUP BY 1
