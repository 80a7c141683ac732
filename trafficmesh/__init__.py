"""Road-traffic detector analytics on Spark.

Hourly lane readings are cleaned, joined to detector sites, matched to their
nearest road edges with a distributed exact nearest-neighbour join, averaged
per road segment, hour and vehicle class, and kept as GeoJSON map snapshots
in an append-only store that dashboards query by time range.

Layers:

* ``functions``  column expressions (time labels, names, UTM projection,
  geometry, colour classes); they never leave the JVM.
* ``operators``  ``DataFrame -> DataFrame`` transformations.
* ``sources``    readers and writers for raw files and the managed tables.
* ``plans``      end-to-end jobs that read a folder of tables and compose
  operators; every public function takes ``(spark, root, ...)``.
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
