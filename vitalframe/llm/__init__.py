"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this package. Its code is pickled by value and shipped with each
job, so executors need only the third-party dependencies installed, not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
