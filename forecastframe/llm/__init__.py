"""Operators that turn raw text, web pages and embeddings into training data.

Each operator is a module of DataFrame-to-DataFrame functions; ``plans`` applies them to a directory
of tables, and ``kernels`` holds the array computations they run inside tasks. An operator that adds
columns overwrites existing columns with the same names and preserves all others.

The modules are pickled by value with the tasks, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
