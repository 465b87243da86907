"""Data reliability for supply-chain inventory events, on Apache Spark.

``functions`` provides column expressions, ``operators`` and ``faults`` provide DataFrame
transformations, ``sources`` reads and writes tables, ``streaming`` updates tables as events
arrive, and ``plans`` composes them into jobs over a directory of input tables.
"""

from stockwarden.policy import DEFAULT_POLICY, Policy

__all__ = ["DEFAULT_POLICY", "Policy"]
