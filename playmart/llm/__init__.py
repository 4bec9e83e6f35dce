"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library depends on this package. Its functions are pickled by value and shipped
with each task, so only the libraries that they call must be installed on the executors.

All operators treat null text as empty, return empty output for empty input, and ignore columns that
they do not reference. Added columns replace input columns of the same name.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
