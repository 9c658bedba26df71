"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Documents are rows with an integer ``doc_id``
and a ``text`` column. Operators that add columns overwrite any of the same name and keep the rest.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
