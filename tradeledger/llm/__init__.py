"""Preparing text and vectors as training data for language models.

Near-duplicate removal, personal data, licence notices, toxicity, language
model scoring, tokenisation, packing, token files and vector search.  Every
operator takes a DataFrame and column names and returns a new DataFrame; the
ready-made jobs over a folder of tables are in ``jobs``.
"""
