"""basketry: market-basket analytics on Spark.

Turns relational tables and basket text files into baskets, profiles them, and
finds the groups of items that often occur together, either exactly (a
distributed level-wise count, Spark's FP-Growth, or the two-pass SON method) or
by repeated seeded sampling followed by one exact count.

Layout:

* ``sources``   - readers and writers (basket text, crash release CSV, sinks)
* ``functions`` - column expressions and small pure helpers (thresholds, formats)
* ``operators`` - DataFrame-to-DataFrame operators (prepare, profile, mine, ...)
* ``plans``     - end-to-end jobs over named tables in a folder
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
