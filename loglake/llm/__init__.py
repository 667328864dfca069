"""Operators for preparing language-model training text with Spark.

Each module holds one operator with a general interface; ``queries`` applies
them to a folder of corpus tables (``<name>.parquet``).
"""
