"""Reporting marts and anomaly detection for a bank's activity data, built on PySpark.

The packages are layered, and each imports only from those listed before it:

* ``functions``: column expressions.
* ``operators``: DataFrame transformations.
* ``models``: scoring models, including feature engineering, training and persistence.
* ``sources``: reading raw tables, and storing or publishing results.
* ``plans``: runnable batch jobs that compose the layers above.
* ``streaming``: the same marts and alerts, updated incrementally as rows arrive.
"""

__version__ = "0.1.0"
