"""Medal, strength and physique models.

Spark aggregates the data into summaries whose size is independent of the row count. NumPy then
fits a model to each sport's summary in a separate task.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
