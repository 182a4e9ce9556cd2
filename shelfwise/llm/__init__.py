"""Preparation of text corpora for language-model training, as distributed Spark jobs.

Each module holds one operator that works on any table of documents;
``queries`` applies them to the tables of a data folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the job, so executors need numpy,
# pyarrow, xxhash and zstandard but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
