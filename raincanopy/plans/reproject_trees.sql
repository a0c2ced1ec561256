-- Tree points in radar stereographic metres and Web Mercator.
SELECT id,
       6370040 * (1 + sin(radians(60))) * tan(radians(45 - lat / 2)) * sin(radians(lng - 10)) AS stereo_x,
       -6370040 * (1 + sin(radians(60))) * tan(radians(45 - lat / 2)) * cos(radians(lng - 10)) AS stereo_y,
       6378137 * radians(lng) AS merc_x,
       6378137 * ln(tan(radians(45 + lat / 2))) AS merc_y
FROM street_trees WHERE lng IS NOT NULL AND lat IS NOT NULL
