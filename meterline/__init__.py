"""meterline: a Spark-native warehouse for taxi-trip records.

Monthly trip files are landed in a lake, appended to a warehouse table, modelled as a
star schema (vendor, time, zone and payment dimensions around one trip fact), checked by a
declarative data-quality suite and analysed with dashboard breakdowns. Every step is a
DataFrame transformation, so the work is partitioned and shuffled by Spark.

Subpackages:

- ``functions``: column expressions (time keys, money casts, labels, file names, formats).
- ``sources``: readers and writers (lake files, zone lookup, warehouse, JDBC).
- ``operators``: DataFrame -> DataFrame building blocks (dimensions, fact, joins,
  analyses, quality checks, integrity checks, lake bookkeeping, sketches).
- ``plans``: whole jobs that read input tables from a folder and return a result.
- ``streaming``: Structured Streaming versions of the loads and running figures.
"""

__version__ = "0.1.0"
