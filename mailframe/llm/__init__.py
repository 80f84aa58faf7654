"""Operators for preparing training text: scoring, deduplication, mixing, formatting and encoding.

The Python that runs in tasks is shipped with each job, so executors need
numpy, pandas and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
