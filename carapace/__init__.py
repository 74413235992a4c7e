"""Spark-native analytics for geolocated sea-turtle occurrence records.

The package turns recorded responses of a paged occurrence endpoint into raw
JSON chunk files (bronze), typed and deduplicated per-species snapshots
(silver), a warehouse occurrence table, three SQL-readable models (staging,
facts, a monthly basin report), data-quality checks, robust STL anomaly scores
and the summaries behind a dashboard.  Every step is a ``DataFrame -> DataFrame``
function; the ``plans`` modules chain them into jobs that read tables by path.

Layout:

* ``functions``  column expressions (date parsing, basin labels, names, paths)
* ``operators``  DataFrame transformations (cleaning, models, checks, series)
* ``sources``    readers and writers (recorded pages, bronze, silver, CSV, runs)
* ``plans``      whole jobs taking ``(spark, tables_dir)``
* ``streaming``  the incremental silver upsert
"""

__version__ = "0.1.0"
