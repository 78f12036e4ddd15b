-- Suppliers with the places their raw city and state text names.
WITH places AS (
    SELECT city_id, array_to_string(list_transform(regexp_extract_all(lower(trim(city_name)), '[\p{L}\p{N}'']+|[^\p{L}\p{N}'']'), lambda t: upper(t[1]) || t[2:]), '') AS city, upper(state_abbr) AS state, lat, lon
    FROM (SELECT *, row_number() OVER (PARTITION BY array_to_string(list_transform(regexp_extract_all(lower(city_name), '[\p{L}\p{N}'']+|[^\p{L}\p{N}'']'), lambda t: upper(t[1]) || t[2:]), ''), upper(state_abbr) ORDER BY city_id) AS rn FROM us_cities)
    WHERE rn = 1
), sup AS (
    SELECT s.supplier_id, s.supplier_name,
           array_to_string(list_transform(regexp_extract_all(lower(trim(s.supplier_city)), '[\p{L}\p{N}'']+|[^\p{L}\p{N}'']'), lambda t: upper(t[1]) || t[2:]), '') AS supplier_city,
           upper(s.supplier_state) AS supplier_state, p.city_id, p.lat, p.lon
    FROM supplier_info s JOIN places p ON s.supplier_city || s.supplier_state = p.city || p.state
)
SELECT supplier_id, supplier_name, supplier_city, supplier_state, city_id, lat, lon FROM sup
