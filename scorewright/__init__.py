"""Spark-native scoring of peer, client and mentor evaluation surveys.

The package turns long survey exports (one row per answered cell) into scored
reports: recency-blended rater scores, threshold shares, Bonus / Normal /
Attention actions, final member scores, audit trails and data-quality tables.
Every operator is a DataFrame transformation built from Spark built-ins.

Layout:
    functions  column expressions (cleaning, parsing, rounding, blends)
    sources    table readers with explicit schemas, the wide CSV adapter, sinks
    operators  DataFrame -> DataFrame building blocks per survey
    plans      end-to-end queries taking (spark, data_dir)
    streaming  incremental versions of the peer pipeline
"""

__version__ = "0.1.0"
