"""Operators that prepare text collections for language-model training.

Each operator takes and returns DataFrames. Words are runs of bytes other than space and the five
ASCII control blanks (``bytes.split`` in Python, ``[\\x20\\t-\\r]+`` as a split pattern in SQL), and
"lower case" folds A-Z only, so results do not depend on a locale or a Unicode version.
"""
