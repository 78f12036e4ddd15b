-- Per state: customers, geocoded customers, suppliers, mean nearest distance.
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
), pairs AS (
    SELECT customer_id, supplier_id, min(floor((2 * 6371008.8 * asin(sqrt(CASE WHEN h > 1.0 THEN 1.0 ELSE h END)) / 1000.0) * 100.0 + 0.5) / 100.0) AS distance_km
    FROM (SELECT c.customer_id, s.supplier_id, pow(sin((radians(s.lat) - radians(c.lat)) / 2), 2) + cos(radians(c.lat)) * cos(radians(s.lat)) * pow(sin((radians(s.lon) - radians(c.lon)) / 2), 2) AS h FROM cust c CROSS JOIN sup s)
    GROUP BY 1, 2
),
nearest AS (
    SELECT customer_id, supplier_id, distance_km FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY distance_km NULLS LAST, supplier_id) AS rn FROM pairs)
    WHERE rn = 1
),
st AS (
    SELECT DISTINCT a.customer_id, upper(trim(a.customer_state)) AS state
    FROM customer_address a JOIN customer_data d ON d.customer_id = a.customer_id
    WHERE a.customer_state IS NOT NULL
),
geo AS (SELECT DISTINCT customer_id, state FROM cust),
per AS (
    SELECT st.state, st.customer_id, geo.customer_id IS NOT NULL AS g, n.distance_km
    FROM st LEFT JOIN geo ON geo.customer_id = st.customer_id AND geo.state = st.state
    LEFT JOIN nearest n ON n.customer_id = st.customer_id
),
sups AS (SELECT supplier_state AS state, count(DISTINCT supplier_id) AS suppliers FROM sup GROUP BY 1)
SELECT p.state, count(*) AS customers, CAST(count(*) FILTER (WHERE g) AS BIGINT) AS geocoded,
       CAST(coalesce(any_value(s.suppliers), 0) AS BIGINT) AS suppliers,
       avg(CASE WHEN g THEN p.distance_km END) AS avg_nearest_km
FROM per p LEFT JOIN sups s ON s.state = p.state
GROUP BY p.state
