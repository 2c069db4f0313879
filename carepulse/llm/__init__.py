"""Preparing text corpora for language-model training: filtering, de-duplication, tokenizing, packing.

Every operator takes and returns DataFrames. Columns that an operator does not
need are ignored, so a table may carry any extra columns.
"""
