-- Places that have customers or suppliers, with how many of each.
WITH places AS (
    SELECT city_id, array_to_string(list_transform(regexp_extract_all(lower(trim(city_name)), '[\p{L}\p{N}'']+|[^\p{L}\p{N}'']'), lambda t: upper(t[1]) || t[2:]), '') AS city, upper(state_abbr) AS state, lat, lon
    FROM (SELECT *, row_number() OVER (PARTITION BY array_to_string(list_transform(regexp_extract_all(lower(city_name), '[\p{L}\p{N}'']+|[^\p{L}\p{N}'']'), lambda t: upper(t[1]) || t[2:]), ''), upper(state_abbr) ORDER BY city_id) AS rn FROM us_cities)
    WHERE rn = 1
),
customers AS (
    SELECT p.city_id, count(DISTINCT a.customer_id) AS customers
    FROM customer_data d
    JOIN customer_address a ON a.customer_id = d.customer_id
    JOIN places p
      ON array_to_string(list_transform(regexp_extract_all(lower(trim(a.customer_city)), '[\p{L}\p{N}'']+|[^\p{L}\p{N}'']'), lambda t: upper(t[1]) || t[2:]), '') = p.city
     AND upper(a.customer_state) = p.state
    GROUP BY 1
),
suppliers AS (
    SELECT p.city_id, count(DISTINCT s.supplier_id) AS suppliers
    FROM supplier_info s JOIN places p ON s.supplier_city || s.supplier_state = p.city || p.state
    GROUP BY 1
)
SELECT p.city_id, p.city, p.state,
       CASE WHEN p.lat IS NOT NULL AND p.lon IS NOT NULL THEN row(p.lon, p.lat) END AS point,
       coalesce(c.customers, 0) AS customers, coalesce(s.suppliers, 0) AS suppliers
FROM places p
LEFT JOIN customers c ON c.city_id = p.city_id
LEFT JOIN suppliers s ON s.city_id = p.city_id
WHERE c.city_id IS NOT NULL OR s.city_id IS NOT NULL
