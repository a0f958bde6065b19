"""tessera: purchase, text, viewer-rating and classifier analytics on Spark.

Sub-packages:

* ``functions`` - column expressions (tokenisers, strict number parsing,
  release years, backslash-escaped fields);
* ``sources`` - readers for delimited text, uploaded CSV files and catalog loads;
* ``operators`` - reusable DataFrame operators (counts, statistics,
  histograms, ranks, top-k, lookups);
* ``plans`` - the jobs: each takes a SparkSession and a tables folder and
  returns a DataFrame;
* ``streaming`` - Structured Streaming jobs with restart-safe sinks.
"""

__version__ = "0.1.0"
