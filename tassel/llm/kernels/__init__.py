"""The numpy and Arrow steps that run inside tasks, on blocks of bounded size.

These modules import nothing from the rest of the library and travel with the tasks that use
them, so executors need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
