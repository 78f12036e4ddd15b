-- One normalised place per untrimmed title-cased name and state, lowest city_id.
WITH places AS (
    SELECT city_id, array_to_string(list_transform(regexp_extract_all(lower(trim(city_name)), '[\p{L}\p{N}'']+|[^\p{L}\p{N}'']'), lambda t: upper(t[1]) || t[2:]), '') AS city, upper(state_abbr) AS state, lat, lon
    FROM (SELECT *, row_number() OVER (PARTITION BY array_to_string(list_transform(regexp_extract_all(lower(city_name), '[\p{L}\p{N}'']+|[^\p{L}\p{N}'']'), lambda t: upper(t[1]) || t[2:]), ''), upper(state_abbr) ORDER BY city_id) AS rn FROM us_cities)
    WHERE rn = 1
)
SELECT city_id, city, state, lat, lon FROM places
