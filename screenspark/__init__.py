"""screenspark: high-recall document screening on Spark SQL and MLlib.

The library is a set of functions from DataFrame to DataFrame:

* ``sources``   explicit-schema readers, the run-log scan and file sinks
* ``functions`` Column builders: text cleaning, rule flags, metric formulas
* ``operators`` corpus preparation, features, sampling, models, evaluation,
                model explanation, comparison of runs and run-log queries
* ``plans``     complete jobs over a folder of tables, one per named query
* ``streaming`` incremental scoring of newly exported records
"""

__version__ = "0.1.0"
