"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames;
``queries`` has one ready-made job per operator for a folder of tables.
"""
