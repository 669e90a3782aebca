"""groovestore: a Spark-native engine for record-collection analytics.

Landed API pages are decoded into a collection feed, validated per fetch run,
merged into eight keyed store tables without ever deleting, and reported on
with DataFrame jobs that scale out on a Spark cluster.
"""

__version__ = "0.1.0"
