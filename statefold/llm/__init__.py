"""Operators that prepare a text corpus for training language models.

The rest of the library does not depend on this package. Operators take DataFrames and process all
rows without truncating texts; :mod:`statefold.llm.queries` applies them to a folder of tables.
"""
