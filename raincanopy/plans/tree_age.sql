-- Age in 2024; unknown when the planting year is missing or 0.
SELECT id, CAST(2024 - NULLIF(pflanzjahr, 0) AS INTEGER) AS age FROM street_trees
