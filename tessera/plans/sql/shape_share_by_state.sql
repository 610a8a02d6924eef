WITH c AS (SELECT state, lower(trim(shape)) AS shape, count(*) AS n FROM sightings
           WHERE state IS NOT NULL AND shape IS NOT NULL GROUP BY ALL),
s AS (SELECT state, sum(n) AS st FROM c GROUP BY state),
h AS (SELECT shape, sum(n) AS sh FROM c GROUP BY shape),
t AS (SELECT sum(n) AS total FROM c)
SELECT state, shape, n, n / st AS state_share, sh / total AS overall_share, (n / st) / (sh / total) AS lift
FROM c JOIN s USING (state) JOIN h USING (shape), t
