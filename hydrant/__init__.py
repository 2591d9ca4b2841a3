"""hydrant: water and sewer network import checks and loads on Apache Spark.

The library reads delivered network data (CAD drawings, GeoPackages and staged
tables), checks it against the existing network and its catalogs with
distributed spatial joins, and loads the deliveries that pass.

Subpackages:

* ``functions``  column expressions: geometry access, value coercion.
* ``operators``  DataFrame operators: grid spatial joins, checks, verdicts,
  reports, CAD checks and loads.
* ``sources``    readers and writers: Parquet tables, DXF, GeoPackage,
  per-batch partitioned sinks, GeoJSON.
* ``plans``      end-to-end jobs that take a folder of tables.
* ``streaming``  the incremental quality gate over arriving staged rows.
"""

__version__ = "0.1.0"
