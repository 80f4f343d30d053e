"""The warehouse's batch jobs, one package per domain.

Every package exports its jobs. A job takes a SparkSession and the landing directory and returns its
result. Jobs that write tables also take a ``warehouse``, which defaults to an empty warehouse in
the cluster's shared directory. Jobs are composed of DataFrame transformations that write nothing,
and ``load_*`` functions return a cleaned table for other jobs without staging it.
"""
