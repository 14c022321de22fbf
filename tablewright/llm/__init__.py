"""Corpus preparation for language-model training.

Operators over document, page and embedding tables: near-duplicate joins, main
text extraction, tokenising, licence recognition, nearest neighbours, quality and
toxicity scores, and mixing sources to target weights.

The functions that run inside Spark tasks are shipped with the job, so executors need
numpy, pyarrow and tokenizers but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
