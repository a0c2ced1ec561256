-- Species by frequency, with the totals of the whole register.
WITH s AS (SELECT lower(trim(species)) AS species FROM street_trees)
SELECT species, COUNT(*) AS n_trees, ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, species) AS rank,
       (SELECT COUNT(*) FROM street_trees) AS total_trees, (SELECT COUNT(DISTINCT species) FROM s) AS total_species
FROM s WHERE species IS NOT NULL GROUP BY species
