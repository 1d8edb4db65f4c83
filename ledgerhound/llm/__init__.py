"""Prepare text for training language models: extract, filter, deduplicate, mix, format and tokenize it.

Nothing else in ledgerhound depends on this package. Its code is pickled by value and shipped with each task, so
executors need its third-party dependencies but not ledgerhound itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
