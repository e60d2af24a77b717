SELECT location_id, location_string, min(country) AS country
FROM {{location_country_pairs}}
GROUP BY ALL
