"""shoplens: product-analytics jobs on Spark.

Profiling, segment rates and funnels, A/B test readouts, range and interval
joins, spend-limit monitoring, time-series diagnostics and forecasts, basket
analysis, classification with threshold tuning and clustering, written as
DataFrame plans so that the work stays distributed.

Layout:
    sources    - declared table schemas, readers, writers, write-once tables
    functions  - column expressions (hashing, bands, calendar, geometry, stats)
    operators  - reusable DataFrame -> DataFrame building blocks
    plans      - the named analyses over the shop's tables
    streaming  - Structured Streaming jobs with checkpointed, restartable sinks
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's functions to Python workers by value, so executors need
# no installed copy of it for the few pandas UDFs the jobs use.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
