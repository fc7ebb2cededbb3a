"""clickwise: click-stream, title-matching, recommender and film-graph jobs on Spark.

Every operator is a function from DataFrames to DataFrames.  Input readers live in
``clickwise.sources``, column expressions in ``clickwise.functions``, relational
operators in ``clickwise.operators``, Structured Streaming jobs in
``clickwise.streaming`` and whole jobs over a folder of input tables in
``clickwise.plans``.
"""

__all__ = ["session"]
