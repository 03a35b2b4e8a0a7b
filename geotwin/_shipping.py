"""Ship the package's task functions by value.

Functions that run inside tasks (pandas and Arrow kernels) are pickled with
their code, so executors need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules["geotwin"])
