"""Text corpus preprocessing for language model training.

The operators take DataFrames, read the columns listed in their docstrings and ignore or pass through all others.
``jobs`` applies each operator to a directory of tables. Nothing outside this subpackage depends on it.
"""
