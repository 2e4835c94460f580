"""Operators that prepare a text corpus for training language models.

Every operator takes DataFrames and returns one; ``queries`` applies them to the
tables of a folder. Texts are read whole, whatever their length.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the job, so it need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
