"""Preparation of text corpora for training language models.

Each module holds one operator over DataFrames and the job that applies it to the
stored tables.  Texts are always read whole; a null text counts as empty.
"""
