"""tallyframe: batch analytics on Spark for movie ratings, hotel-review text and shop commerce.

Every analysis is a function from DataFrames to a DataFrame built from Spark SQL expressions, so
Catalyst prunes columns, pushes filters into the Parquet scan and plans partial aggregation.
Subpackages:

* ``sources``   - reading the raw tables and delimited text, writing text sinks
* ``functions`` - column expressions: trimming, lenient numbers, dates, bands, report formats
* ``operators`` - reusable table operations: lookups, anti joins, weighted regroups, top-k
* ``plans``     - the analyses of the three families, the text reports and the learned models
* ``streaming`` - incremental versions of the analyses on Structured Streaming

``tallyframe.settings`` holds session settings suited to large inputs; ``python -m tallyframe``
runs every batch report.
"""

__version__ = "0.1.0"
