"""threadmood: sentiment analytics over forum comments on Spark.

Subpackages: ``sources`` (readers, staging, report files, current tables),
``functions`` (column expressions and SQL functions), ``operators``
(DataFrame-in, DataFrame-out building blocks), ``plans`` (training,
scoring, reporting and ready-to-run jobs) and ``streaming``.
"""

__version__ = "0.1.0"
