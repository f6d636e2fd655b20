"""farebox: trip-record analytics on Spark.

Raw trip files go in; typed, flagged, quarantined and de-duplicated Silver
tables, a star schema with a versioned zone dimension, profiling reports,
business measures and streaming monitors come out. Every step is a
DataFrame -> DataFrame function so Catalyst can prune, push down and plan the
whole job; only the modules in ``farebox.plans`` and ``farebox.streaming``
write tables.
"""

__version__ = "0.1.0"
