"""Preparing text corpora for language-model training: filters, duplicates, mixing and formats.

Each module is one operator over DataFrames and names its inputs, results and the treatment of
nulls.  ``jobs`` applies the operators to a folder of tables.
"""
