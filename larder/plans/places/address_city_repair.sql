-- The known city closest to each unknown one, compared with every city of its state.
WITH places AS (
    SELECT array_to_string(list_transform(regexp_extract_all(lower(trim(city_name)), '[\p{L}\p{N}'']+|[^\p{L}\p{N}'']'), lambda t: upper(t[1]) || t[2:]), '') AS city, upper(state_abbr) AS state
    FROM us_cities
),
unknown AS (
    SELECT a.*, lower(trim(a.customer_city)) AS typed, upper(trim(a.customer_state)) AS state
    FROM customer_address a
    WHERE a.customer_id IN (SELECT customer_id FROM customer_data) AND a.customer_city IS NOT NULL AND a.customer_state IS NOT NULL
      AND NOT EXISTS (
          SELECT 1 FROM places p
          WHERE p.state = upper(a.customer_state)
            AND p.city = array_to_string(list_transform(regexp_extract_all(lower(trim(a.customer_city)), '[\p{L}\p{N}'']+|[^\p{L}\p{N}'']'), lambda t: upper(t[1]) || t[2:]), ''))
),
close AS (
    SELECT u.typed, u.state, p.city, levenshtein(u.typed, lower(p.city)) AS edits
    FROM (SELECT DISTINCT typed, state FROM unknown) u
    JOIN (SELECT DISTINCT city, state FROM places) p ON p.state = u.state
    WHERE levenshtein(u.typed, lower(p.city)) <= 2
),
best AS (
    SELECT typed, state, edits, count(*) AS candidates, CASE WHEN count(*) = 1 THEN min(city) END AS suggested_city
    FROM close GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY typed, state ORDER BY edits) = 1
)
SELECT u.customer_id, u.customer_city, u.customer_state, b.suggested_city, CAST(b.edits AS INTEGER) AS edits,
       coalesce(b.candidates, 0) AS candidates
FROM unknown u LEFT JOIN best b ON b.typed = u.typed AND b.state = u.state
