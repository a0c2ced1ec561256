-- Per tidy district key: trees, distinct species, most frequent species.
WITH k AS (
    SELECT lower(trim(bezirk)) AS district, lower(trim(species)) AS sp FROM street_trees
), counts AS (
    SELECT district, sp, COUNT(*) AS n FROM k WHERE sp IS NOT NULL GROUP BY 1, 2
)
SELECT d.district, d.n_trees,
       (SELECT COUNT(*) FROM counts c WHERE c.district IS NOT DISTINCT FROM d.district) AS n_species,
       (SELECT c.sp FROM counts c WHERE c.district IS NOT DISTINCT FROM d.district ORDER BY c.n DESC, c.sp LIMIT 1) AS top_species
FROM (SELECT district, COUNT(*) AS n_trees FROM k GROUP BY district) d
