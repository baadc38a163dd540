"""NumPy routines that run inside Spark tasks, on one short series or one batch of rows at a time.

They are pickled by value with each task, so executors need NumPy but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
