"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operation on a DataFrame: language identification, near
duplicates of texts and of vectors, source mixing, sharding, URL filtering, byte-level
BPE, personal data, toxicity and quality rules.  ``queries`` binds them to stored
tables.

Functions that run in Python workers travel with the job, so executors need NumPy,
PyArrow and the tokenizer library but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
