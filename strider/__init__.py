"""strider: activity recognition from body-worn accelerometer readings, on Spark.

Load and validate readings, clean them, cut each recording into sliding windows, compute
statistical, peak, spectral and cross-axis features per window, profile and select
features, train and tune activity classifiers with MLlib, score tables and streams, and
evaluate prediction tables. Every operator is a DataFrame-to-DataFrame function.
"""

import sys

from pyspark import cloudpickle

# Functions shipped to Python workers (pandas UDFs, mapInPandas) are pickled by value, so
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
