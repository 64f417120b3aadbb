"""Preparation of language-model training data: one module per operator.

Each operator takes DataFrames and column names and returns a DataFrame. Only the
named columns are read, so further columns of any name never clash with results.
"""
