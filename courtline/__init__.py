"""courtline: point-by-point tennis charting analytics on Apache Spark.

The package turns raw charted points (one row per delivered CSV line) into a
cleaned point table, a star schema (match and player dimensions around a point
fact partitioned by year and round group) and a set of reports: yearly counts
and rates, per-player and per-match statistics, data-quality checks, sketches,
graph and model jobs, and streaming ingestion of a live point feed.

Every transformation is a ``DataFrame -> DataFrame`` or ``Column -> Column``
function; the runnable jobs in :mod:`courtline.plans.jobs` wire them to tables
read from a folder.
"""

__version__ = "0.1.0"
