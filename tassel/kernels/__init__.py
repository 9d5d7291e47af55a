"""NumPy kernels that run inside Spark tasks on row blocks of bounded size.

These modules import nothing from the rest of the library and are pickled by value with the tasks
that use them, so executors need numpy and pyarrow but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
