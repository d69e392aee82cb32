"""reelstats: movie-catalogue analytics on Spark DataFrames.

Every analysis is a function from DataFrames to a lazy DataFrame, so Catalyst
can prune columns, push filters into the scans and pick join strategies.
``reelstats.queries`` wraps each analysis as a job of ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
