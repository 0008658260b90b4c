"""Operators that prepare text corpora for training language models.

Every module holds one operator with a DataFrame interface; ``queries`` applies them to
the tables of a corpus folder.
"""
