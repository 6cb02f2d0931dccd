"""Operators that prepare text corpora for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise, null
text is treated as empty and an empty input produces an empty result. Extra input columns do not
affect an operator, and any that share a name with an output column are overwritten. Nothing else
in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
