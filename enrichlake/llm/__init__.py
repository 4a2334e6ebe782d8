"""LLM training data preparation: archiving, cleaning, mixing and tokenization.

Operators take and return DataFrames. They read only their documented columns, so other columns
can have any name. `enrichlake.llm.queries` applies each operator to a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
