"""Corpus preparation for language-model training: filtering, duplicate
removal, scanning, mixing, packing and chat formatting."""

import sys

from pyspark import cloudpickle

# Send the Python functions of these operators to the executors with each job,
# so the package need only be installed where the job is submitted.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
