"""quarry: graph, vector and ratings mining on Spark DataFrames.

The library is a set of plain functions that take and return DataFrames.  The
caller owns the SparkSession.  Subpackages:

* ``sources``   - table loaders, text-line parsers, validation and sinks
* ``functions`` - column expressions over vectors, URLs and seeded randomness
* ``operators`` - link analysis, clustering, decomposition, collaborative
  filtering, factorization and sketches
* ``streaming`` - Structured Streaming jobs over the crawl and rating logs
* ``plans``     - named end-to-end jobs that read a folder of tables
"""

__version__ = "0.1.0"
