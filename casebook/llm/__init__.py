"""Jobs that prepare text corpora for training language models.

Each module holds one job with a general interface over DataFrames; ``queries`` applies
them to the tables of a folder.
"""
