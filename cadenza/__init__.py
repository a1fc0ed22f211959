"""Listening analytics and song recommendation on Spark.

The package turns play logs into user/song play-count triplets, validates, samples and ranks
them, trains song factor models (alternating least squares, factorization machines), finds
each song's nearest neighbours and serves a stream of "songs like this one" requests while
keeping a history of the answers.  Everything is expressed with DataFrames, Spark SQL
functions, Spark ML and Structured Streaming.

Sub-packages:

* ``functions``  - column expressions shared by the jobs (parsing, vectors, hashing, messages)
* ``sources``    - readers and writers for logs, triplet files, factor and history tables
* ``operators``  - the data operators (ingest, catalogue, sampling, neighbours, ALS, FM, ...)
* ``streaming``  - Structured Streaming jobs (request gate, serving, running counts)
* ``plans``      - named end-to-end jobs over a folder of input tables
"""

import sys

from pyspark import cloudpickle

# Python functions run by Spark tasks (pandas and state functions) are shipped with their code,
# so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "sources", "operators", "streaming", "plans", "session"]
