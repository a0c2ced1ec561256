-- Web-Mercator tile of each located tree at zooms 0 to 14.
SELECT t.id, CAST(z.range AS INTEGER) AS z,
       CAST(floor((t.lng + 180) / 360 * pow(2, z.range)) AS INTEGER) AS x,
       CAST(floor((1 - asinh(tan(radians(t.lat))) / pi()) / 2 * pow(2, z.range)) AS INTEGER) AS y
FROM street_trees t CROSS JOIN range(15) z
WHERE t.lng IS NOT NULL AND t.lat IS NOT NULL
