"""Preparation of text for training language models: deduplication, quality and language
scores, personal data, tokens, shards and packed sequences."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with their code: executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
