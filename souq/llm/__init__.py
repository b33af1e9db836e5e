"""Operators for preparing text and vector corpora for model training.

Functions that run inside tasks travel with the job, so executors need NumPy
and PyArrow but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
