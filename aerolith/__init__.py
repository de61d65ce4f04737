"""aerolith: Spark-native Bronze/Silver/Gold pipelines for hourly weather and air-quality streams.

The package is a library of DataFrame -> DataFrame operators (``operators``), column
expressions (``functions``), table readers (``sources``), whole pipelines assembled from
them (``plans``) and Structured Streaming jobs (``streaming``).
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Ship the package's code with UDFs and pandas functions, so executors need not have it
# installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
