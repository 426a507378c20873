"""Text corpus preparation for language-model training: filter, deduplicate, mix and tokenize.

The rest of the library does not depend on this subpackage. See `README.md` in this directory for
the list of operators. Operators that add columns overwrite input columns of the same name and pass
all other columns through; the remaining operators read only the columns they reference.
"""
