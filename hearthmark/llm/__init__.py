"""Operators that turn a text corpus into training data for language models.

Nothing else in the library depends on this subpackage. Its operators take the names of the id and
text columns as arguments and read no other columns, so extra columns may have any name.
"""
