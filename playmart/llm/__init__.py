"""Preparation of text corpora and embeddings for language-model training.

Every operator takes DataFrames and column names and returns a DataFrame;
``queries`` holds ready-made jobs over a folder of tables.
"""
