"""Preparing text corpora for language-model training.

Every module takes DataFrames of documents or pages and returns DataFrames.  Nothing outside this
subpackage imports it.
"""
