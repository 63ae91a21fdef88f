"""Preparation of text corpora for language-model training.

Every operator takes DataFrames and returns a DataFrame; ``queries`` binds
them to a folder of tables.
"""
