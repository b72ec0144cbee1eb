"""Operators for preparing language-model training text from a table of documents.

Every operator takes DataFrames and returns a DataFrame; the modules also hold
one function per job that reads the ``documents`` table of a folder and applies
the operator with its production parameters.
"""
