"""A three-zone data lake of real-estate sales on Spark.

Raw CSV batches are cleaned into a trusted Parquet zone partitioned by state,
then dated into an analytic zone partitioned by batch date.  Around that flow
sit repeatable generators of new batches, data-quality reports, incremental
and streaming loads, and analytic queries over the sales.
"""

import sys

from pyspark import cloudpickle

# Python code that runs inside tasks (the raw-zone file writer, pandas UDFs)
# is shipped by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
