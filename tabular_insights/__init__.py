"""Profiling, cleaning, segment reports and survival modelling for labelled
passenger manifests, written as composable Spark DataFrame operators.

Subpackages:

* ``functions`` -- column expressions (number parsing, rounding, bands, CSV fields).
* ``operators`` -- table-in, table-out building blocks (profiles, features,
  segments, classification metrics, the classifier, manifest line parsing).
* ``sources``   -- Parquet tables, CSV folders, saved models and snapshot tables.
* ``plans``     -- the named passenger queries and batch jobs built from operators.
* ``streaming`` -- Structured Streaming jobs over landed manifest lines.
"""

__version__ = "0.1.0"
