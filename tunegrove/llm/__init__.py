"""Operators that turn a raw text corpus into training data for language models.

``README.md`` in this folder describes each one. Nothing else in the library depends on this
package. Its task code is pickled by value, so it does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
