-- One row per stored location id.
SELECT location_id, min(location_string) AS location_string, min(country) AS country
FROM locations
GROUP BY location_id
