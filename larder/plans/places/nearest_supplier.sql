-- Nearest supplier of every geocodable customer, by brute force over all customer-supplier pairs.
WITH places AS (
    SELECT city_id,
           array_to_string(list_transform(regexp_extract_all(lower(trim(city_name)), '[\p{L}\p{N}'']+|[^\p{L}\p{N}'']'), lambda t: upper(t[1]) || t[2:]), '') AS city,
           upper(state_abbr) AS state, lat, lon
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY array_to_string(list_transform(regexp_extract_all(lower(city_name), '[\p{L}\p{N}'']+|[^\p{L}\p{N}'']'), lambda t: upper(t[1]) || t[2:]), ''),
                         upper(state_abbr)
            ORDER BY city_id) AS rn
        FROM us_cities)
    WHERE rn = 1
),
cust AS (
    SELECT a.customer_id, p.lat, p.lon
    FROM customer_data d
    JOIN customer_address a ON a.customer_id = d.customer_id
    JOIN places p
      ON array_to_string(list_transform(regexp_extract_all(lower(trim(a.customer_city)), '[\p{L}\p{N}'']+|[^\p{L}\p{N}'']'), lambda t: upper(t[1]) || t[2:]), '') = p.city
     AND upper(a.customer_state) = p.state
),
sup AS (
    SELECT s.supplier_id, s.supplier_name, p.lat, p.lon
    FROM supplier_info s
    JOIN places p ON s.supplier_city || s.supplier_state = p.city || p.state
),
pairs AS (
    SELECT customer_id, supplier_id, supplier_name,
           floor((2 * 6371008.8 * asin(sqrt(CASE WHEN h > 1.0 THEN 1.0 ELSE h END)) / 1000.0) * 100.0 + 0.5) / 100.0 AS distance_km
    FROM (
        SELECT c.customer_id, s.supplier_id, s.supplier_name,
               pow(sin((radians(s.lat) - radians(c.lat)) / 2), 2)
             + cos(radians(c.lat)) * cos(radians(s.lat)) * pow(sin((radians(s.lon) - radians(c.lon)) / 2), 2) AS h
        FROM cust c CROSS JOIN sup s)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY distance_km ASC NULLS LAST, supplier_id) AS rn
    FROM pairs
)
SELECT r.customer_id, d.first_name, d.last_name, d.email, r.supplier_id, r.supplier_name, r.distance_km
FROM ranked r JOIN customer_data d ON d.customer_id = r.customer_id
WHERE rn = 1
ORDER BY d.last_name NULLS LAST, d.first_name NULLS LAST
