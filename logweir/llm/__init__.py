"""Operators that turn a corpus into training data for language models.

Nothing else in the library imports this package. Its task code is pickled by value with each job, so executors
only need the third-party packages installed, not logweir itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
