"""Text corpus preprocessing for language model training.

Each operator is a DataFrame transformation in its own module; ``queries`` applies them to a
directory of tables. Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
