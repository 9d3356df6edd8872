"""Preparing text corpora for language-model training.

Each module is one operator on a DataFrame of documents, pages or
conversations, with a function ``(spark, folder)`` that runs it over the
tables in a folder.
"""
