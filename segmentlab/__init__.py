"""Analyse the drivers of home-value estimation error with Spark.

``functions`` and ``operators`` work on any DataFrame, ``sources`` reads and writes data, and
``plans`` and ``streaming`` contain the jobs that process the parcel roll and its sales.
"""

__version__ = "0.1.0"
