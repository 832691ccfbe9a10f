"""tessera: flight-delay reports and document-similarity jobs on Spark DataFrames.

The package is organised by role:

* ``functions`` -- column expressions (field extraction, tokenizers, text formats).
* ``sources`` -- readers and writers for tables, text files, Avro and Parquet.
* ``operators`` -- DataFrame-to-DataFrame building blocks (aggregates, joins, similarity).
* ``plans`` -- whole jobs that read stored tables and return or store results.
* ``streaming`` -- incremental and Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"

import sys as _sys

try:
    # Functions that run in Python workers (grouped-map and map-in-pandas steps)
    # are shipped by value, so executors need no installed copy of this package.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
