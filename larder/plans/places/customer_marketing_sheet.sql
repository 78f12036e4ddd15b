-- Recommendation rows with the customer's nearest supplier.
WITH places AS (
    SELECT city_id, array_to_string(list_transform(regexp_extract_all(lower(trim(city_name)), '[\p{L}\p{N}'']+|[^\p{L}\p{N}'']'), lambda t: upper(t[1]) || t[2:]), '') AS city, upper(state_abbr) AS state, lat, lon
    FROM (SELECT *, row_number() OVER (PARTITION BY array_to_string(list_transform(regexp_extract_all(lower(city_name), '[\p{L}\p{N}'']+|[^\p{L}\p{N}'']'), lambda t: upper(t[1]) || t[2:]), ''), upper(state_abbr) ORDER BY city_id) AS rn FROM us_cities)
    WHERE rn = 1
),
pairs AS (
    SELECT a.customer_id
    FROM customer_data d
    JOIN customer_address a ON a.customer_id = d.customer_id
    JOIN places p
      ON array_to_string(list_transform(regexp_extract_all(lower(trim(a.customer_city)), '[\p{L}\p{N}'']+|[^\p{L}\p{N}'']'), lambda t: upper(t[1]) || t[2:]), '') = p.city
     AND upper(a.customer_state) = p.state
),
idx AS (
    SELECT DISTINCT recipe_id, tag, recipe_name FROM (
        SELECT recipe_id, recipe_name, trim(replace(t, '"', '')) AS tag
        FROM (SELECT recipe_id, recipe_name, unnest(CAST(try_cast(tag_list AS JSON) AS VARCHAR[])) AS t
              FROM recipe WHERE json_type(try_cast(tag_list AS JSON)) = 'ARRAY'))
    WHERE tag IS NOT NULL AND tag <> ''
),
ranked AS (
    SELECT customer_id, tag, row_number() OVER (PARTITION BY customer_id ORDER BY tag NULLS LAST) AS rn
    FROM (SELECT p.customer_id, trim(t.tag_property) AS tag
          FROM pairs p JOIN customer_survey s ON s.customer_id = p.customer_id JOIN recipe_tags t ON t.tag_id = s.tag_id)
),
prefs AS (
    SELECT customer_id, max(CASE WHEN rn = 1 THEN tag END) AS preference1, max(CASE WHEN rn = 2 THEN tag END) AS preference2,
           max(CASE WHEN rn = 3 THEN tag END) AS preference3
    FROM ranked GROUP BY 1
),
firsts AS (SELECT tag, min(recipe_name) AS n FROM idx GROUP BY 1),
recs AS (
    SELECT p.customer_id, d.first_name, d.last_name, d.email, p.preference1, p.preference2, p.preference3,
           array_to_string(list_transform(regexp_extract_all(lower(trim(f.n)), '[\p{L}\p{N}'']+|[^\p{L}\p{N}'']'), lambda t: upper(t[1]) || t[2:]), '') AS suggested_recipe
    FROM prefs p JOIN customer_data d ON d.customer_id = p.customer_id LEFT JOIN firsts f ON f.tag = p.preference1
),
cust AS (
    SELECT a.customer_id, p.lat, p.lon
    FROM customer_data d
    JOIN customer_address a ON a.customer_id = d.customer_id
    JOIN places p
      ON array_to_string(list_transform(regexp_extract_all(lower(trim(a.customer_city)), '[\p{L}\p{N}'']+|[^\p{L}\p{N}'']'), lambda t: upper(t[1]) || t[2:]), '') = p.city
     AND upper(a.customer_state) = p.state
),
sup AS (SELECT s.supplier_id, s.supplier_name, p.lat, p.lon FROM supplier_info s JOIN places p ON s.supplier_city || s.supplier_state = p.city || p.state),
dist AS (
    SELECT customer_id, supplier_id, supplier_name, floor((2 * 6371008.8 * asin(sqrt(CASE WHEN h > 1.0 THEN 1.0 ELSE h END)) / 1000.0) * 100.0 + 0.5) / 100.0 AS distance_km
    FROM (SELECT c.customer_id, s.supplier_id, s.supplier_name, pow(sin((radians(s.lat) - radians(c.lat)) / 2), 2) + cos(radians(c.lat)) * cos(radians(s.lat)) * pow(sin((radians(s.lon) - radians(c.lon)) / 2), 2) AS h FROM cust c CROSS JOIN sup s)
),
nearest AS (
    SELECT customer_id, supplier_id, supplier_name, distance_km FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY distance_km NULLS LAST, supplier_id) AS rn FROM dist)
    WHERE rn = 1
)
SELECT r.customer_id, r.first_name, r.last_name, r.email, n.supplier_id, n.supplier_name, n.distance_km,
       r.preference1, r.preference2, r.preference3, r.suggested_recipe
FROM recs r LEFT JOIN nearest n ON n.customer_id = r.customer_id
