SELECT floor(lng::DOUBLE)::INTEGER AS cell_lng, floor(lat::DOUBLE)::INTEGER AS cell_lat, count(*) AS n_sightings,
       count(DISTINCT lower(trim(shape))) AS n_shapes
FROM sightings WHERE lng IS NOT NULL AND lat IS NOT NULL GROUP BY ALL
