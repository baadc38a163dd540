"""Text corpus preprocessing for language model training: extraction, filtering, deduplication, mixing and packing.

Operators take and return DataFrames; `queries` applies them to the tables in a data directory. Code that runs
inside tasks is pickled by value, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

from shelfcast import errors

cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
