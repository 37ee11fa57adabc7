"""slicewise: restaurant loyalty and pizza delivery analytics on Apache Spark.

The package turns raw, messy operational tables (purchases, menu, members,
couriers, order lines, delivery records, ratings, pizza catalogue) into
cleaned tables and reports. Every job is a function of DataFrames built from
Spark's own expressions, so Catalyst plans it and it scales with the cluster.

Layout:

* ``sources``   - explicit raw schemas, readers and the table store;
* ``functions`` - column expressions (missing values, id lists, unit parsing,
  minute arithmetic, exact rounding);
* ``operators`` - the reports and cleaning steps, one module per domain;
* ``plans``     - jobs that write tables, and ready-to-run reports that read a
  data folder;
* ``streaming`` - incremental, restart-safe versions of the cleaning and
  running-total jobs.
"""

__version__ = "0.1.0"
