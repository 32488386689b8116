"""roadtrace: fleet-scale vehicle GPS processing on Apache Spark.

The package turns raw GPS receiver reports into clean points, measures the
geodesic distance between fixes, detects standstills, splits tracks into
trips, moves points between files, message queues and JDBC tables, and
builds per-trip GeoJSON lines and daily reports.  Every operator is a
function from DataFrame to DataFrame; parameters are keyword arguments.
"""

__version__ = "0.1.0"
