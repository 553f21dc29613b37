"""tidemark: windowed and stateful event analytics on Spark tables and streams.

Every operator is a plain function from DataFrame to DataFrame, usable with
``df.transform``.  Batch forms are expressed with Spark SQL built-ins so that
Catalyst can push filters and projections into the scan, combine aggregates
map-side and pick join strategies; streaming forms use Structured Streaming.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# The package's own Python functions (custom-logic operators, stateful
# processors) run in Spark's Python workers.  Pickling them by value ships
# their code with each task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
