"""Operators that turn a raw text corpus into training data for language models.

All operators follow the same conventions. IDs are integers. Null text is treated as an empty
string, and input text is never truncated. Operators that add columns preserve all input rows and
columns, except that an output column overwrites an input column with the same name. Nothing else
in the library imports this package.
"""
