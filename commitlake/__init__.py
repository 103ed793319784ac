"""commitlake: a Spark-native commit-ingestion and analysis library.

Raw commit records arrive on a topic as JSON documents.  The library cleans
them into typed commits (batch and streaming share one cleaner), keeps a
restartable raw archive, harvests commit documents from landed REST API
responses, and builds analysis tables over the de-duplicated commit history.
"""

__version__ = "0.1.0"
