"""Transformations that prepare a text corpus for language model training.

They read the ``doc_id`` (integer) and ``text`` columns and ignore all others unless documented
otherwise. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
