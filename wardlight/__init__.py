"""Hospital readmission analytics on Apache Spark.

The package is layered. ``functions`` builds column expressions, ``operators`` and ``models``
transform DataFrames, ``sources`` reads and writes tables, and ``plans`` and ``streaming``
compose these into jobs that take a SparkSession and a data directory.
"""

__version__ = "0.1.0"
