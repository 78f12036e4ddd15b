-- City and state pairs held by several rows, with the largest distance between any two of them.
WITH named AS (SELECT upper(trim(city_name)) AS city, upper(trim(state_abbr)) AS state, radians(lat) AS phi, radians(lon) AS lmb FROM us_cities),
repeated AS (SELECT city, state, count(*) AS "rows" FROM named GROUP BY 1, 2 HAVING count(*) > 1),
placed AS (SELECT *, row_number() OVER () AS n FROM named WHERE phi IS NOT NULL AND lmb IS NOT NULL),
apart AS (
    SELECT a.city, a.state,
           max(2 * 6371.0088 * asin(sqrt(least(1, pow(sin((b.phi - a.phi) / 2), 2) + cos(a.phi) * cos(b.phi) * pow(sin((b.lmb - a.lmb) / 2), 2))))) AS km
    FROM placed a JOIN placed b ON a.city = b.city AND a.state = b.state AND a.n < b.n
    GROUP BY 1, 2
)
SELECT city, state, "rows", floor(km * 100 + 0.5) / 100 AS spread_km FROM repeated LEFT JOIN apart USING (city, state)
