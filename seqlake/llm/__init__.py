"""Text operators for preparing language-model training data with Spark.

Each module holds one operator on DataFrames of documents, messages or web
pages, together with the query that applies it to a data folder.
"""
