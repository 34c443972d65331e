"""Text corpus preparation for language-model training: filtering, deduplication, mixing, packing and storage.

Each operator is a module that works on DataFrames with any column names. ``queries`` applies them to the
tables in a data folder. Nothing else in the library imports this package.
"""

from pyspark import cloudpickle

import channelscope

# Pickle task code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(channelscope)
