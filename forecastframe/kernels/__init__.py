"""Arrow UDFs for sequential recurrences that have no efficient Spark built-in.

Spark aligns, validates and partitions the series; each UDF then runs its recurrence vectorized
across all series in an Arrow batch. The modules are pickled by value with the tasks, so
executors need only NumPy and PyArrow installed, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
