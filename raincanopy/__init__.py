"""raincanopy: rain and water analytics for city street trees on Spark.

The package turns hourly radar rasters, a stored sparse rain series, the street
tree register, waterings and adoptions, and hourly weather responses into
the tables a tree-watering map needs: a dense 30-day rain series per radar
cell and tree, a per-tree water layer with map tiles, and a three-year daily
weather store.  Every operator is a function from DataFrames to DataFrames;
the ``plans`` modules wire them into jobs that read a folder of Parquet tables.
"""

from raincanopy.config import DEFAULT_AS_OF, RAIN_DAYS

__all__ = ["DEFAULT_AS_OF", "RAIN_DAYS"]
