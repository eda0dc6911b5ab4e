"""NumPy kernels that run inside Spark tasks on chunks of bounded size.

They are pickled by value and shipped with the tasks, so executors need NumPy and PyArrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
