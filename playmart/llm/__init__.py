"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames; ``queries`` applies them to the
``documents``, ``pages``, ``benchmark`` and ``labels`` tables. Every operator
reads only the columns it names, so further columns of its input never clash.
"""
