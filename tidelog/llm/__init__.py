"""Operators that prepare a text corpus for training a language model.

Nothing else in tidelog imports this package. See README.md in this directory for the operators.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only the third-party dependencies, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
