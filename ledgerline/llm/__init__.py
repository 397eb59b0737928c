"""Preparation of text for training language models: cleaning, duplicates, formats and token counts.

Each module holds one operation on a table of documents or conversations. The
operations take DataFrames and return DataFrames, read whole texts, and do
their heavy work in Spark tasks.
"""
