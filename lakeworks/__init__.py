"""PySpark jobs for lakehouse tables, document collections and fleet telemetry."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task code by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
