"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function over DataFrames with its own
parameters.  ``wardflow.llm.jobs`` applies them to the tables of a folder.
"""
