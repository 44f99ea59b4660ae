"""scorelens: compare how several rating systems score the same catalogue, on Spark.

The package is organised in layers:

* ``sources``   - declared schemas, table loading, delimited and JSON Lines I/O.
* ``functions`` - column expressions (number parsing, title keys, text canonicalisation).
* ``operators`` - general ``DataFrame -> DataFrame`` building blocks that take column names.
* ``plans``     - the movie score study: each job binds operators to the study's tables.
* ``streaming`` - Structured Streaming jobs over arriving user ratings.
"""

__version__ = "0.1.0"
