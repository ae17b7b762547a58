"""Prepare text for training language models: extract, filter, deduplicate, score, tokenize and pack it.

`corpus` documents how all operators handle edge-case rows, and `queries` runs each operator on a directory of tables.
"""
