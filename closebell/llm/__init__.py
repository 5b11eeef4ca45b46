"""Text corpus preparation for language-model training: filtering, deduplication, decontamination and encoding.

Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
