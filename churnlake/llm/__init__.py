"""Operators for preparing a text corpus to train language models on.

Each module holds one operator with its own general interface, and one function
of (spark, data_dir) that applies it to a whole table of a data folder.
"""
