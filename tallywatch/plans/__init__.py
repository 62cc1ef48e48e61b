"""Runnable batch jobs.

Each job takes a SparkSession and a ``source`` (a directory of Parquet tables or a ``Sources`` instance) and
returns a DataFrame. Jobs that persist tables also take a ``store``, which defaults to a new directory
in the session's shared scratch space. Date-dependent jobs take a ``run_time``.

The ``sql`` directory holds a reference query for each job whose output can be expressed in SQL.
"""
