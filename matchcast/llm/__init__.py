"""Operations that prepare text and vectors for training language models.

Each module holds one operation as a function over DataFrames.  ``queries``
applies them to the stored tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the job, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
