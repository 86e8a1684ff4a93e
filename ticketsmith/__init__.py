"""ticketsmith: support-ticket ingestion, table refresh and passage retrieval on Spark.

Every operator is a function from DataFrames to DataFrames (or a Structured
Streaming query).  Column names, rule sets and model callables are parameters;
the ticket layout is a preset in :mod:`ticketsmith.schemas`.
"""

__all__ = ["schemas", "session"]
