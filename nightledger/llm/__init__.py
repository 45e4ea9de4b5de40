"""Operators that prepare a text corpus for training language models.

They take DataFrames with fixed column names: ``doc_id`` and ``text`` for documents, ``url`` or ``html`` for web
pages. Unless its docstring says otherwise, every operator

* returns one row per input row, so duplicates are preserved and empty input produces empty output;
* treats null text as an empty string, never truncates input text, and accepts null or duplicate ids;
* passes extra columns through unchanged, but overwrites any that share a name with an output column.

Nothing else in the library imports this package.
"""
