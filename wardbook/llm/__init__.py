"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents and the query that
applies it to a folder of tables.  Functions of this package travel with the
job, so executors need not have it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
