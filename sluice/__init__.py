"""sluice: batch analytics for text, follower graphs and network traffic on Spark.

Sub-packages:

* ``functions``: column expressions (tokenizers, lenient parsing, epoch time
  buckets, text renderings).
* ``sources``: readers of Parquet tables, text lines and typed TSV, and text sinks.
* ``operators``: DataFrame-to-DataFrame operators of the three job families.
* ``plans``: complete jobs of ``(spark, base)`` and their command-line entry.
* ``streaming``: continuously maintained counts and batch merges into stored tables.
"""

__version__ = "0.1.0"
