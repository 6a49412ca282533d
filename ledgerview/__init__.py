"""ledgerview: a shipping-priority view kept exact under inserts and deletes, on Spark.

Subpackages:

* ``sources``   - readers for tables, change logs and pipe-delimited text feeds;
* ``functions`` - column expressions (exact money, result text rendering);
* ``operators`` - changelog folding and normalization, foreign-key joins over time,
  retractable aggregates and skew-safe running totals;
* ``plans``     - the end-to-end jobs built from those operators;
* ``streaming`` - the same jobs as Structured Streaming queries.
"""
