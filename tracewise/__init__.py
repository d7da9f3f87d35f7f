"""Registry tracing reconciliation on Apache Spark.

The library extracts a tracing cohort from a normalised person registry,
saves it as a dated audit snapshot, batches it into tracing requests, parses
the tracing service's reply, reports field-level discrepancies and writes
newly learned dates of death back to the registry.  Every step is a
DataFrame transformation, so the work is planned by Catalyst and runs on
however many executors the session has.
"""

__version__ = "0.1.0"
