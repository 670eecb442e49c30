"""gridrisk: gridded weather archives and wildfire-risk modelling on Spark.

The package is a set of functions from DataFrames to DataFrames:

* ``sources``   read forecast grid archives, station day files, fire points
                and weekly rasters into typed DataFrames, and write products;
* ``functions`` column expressions (valid day, calendar parts, epoch, weeks);
* ``operators`` grid geometry, region crop, alignment, cleaning, statistics,
                sampling, feature expansion and spatial joins;
* ``plans``     end-to-end jobs: forecast tables, backfill, training, scoring;
* ``streaming`` incremental ingestion of arriving grid and station files.
"""

from gridrisk.config import GridSpec, MEASURES, HORIZON_DAYS

__all__ = ["GridSpec", "MEASURES", "HORIZON_DAYS"]
