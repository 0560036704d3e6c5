"""Operators that turn raw text into training data for language models.

Nothing else in the library imports this package, so it can be left out of a deployment.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
