"""Jobs that prepare a text corpus for language-model training."""

import sys

from pyspark import cloudpickle

# Executors receive this package's functions by value, so they need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
