"""Training, inference, evaluation and tracking for the channel classifier."""

from pyspark import cloudpickle

import channelscope

# Pickle by value to ship the NumPy code with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(channelscope)
