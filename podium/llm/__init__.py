"""Operators that prepare text for training language models. Nothing else in the library depends on them.

Each operator takes DataFrames and returns a DataFrame; ``jobs`` applies them to a directory of tables.
Unless documented otherwise, all operators handle edge cases the same way:

- Null text is treated as an empty string, and text is processed in full regardless of length.
- An empty input produces an empty result with the usual schema.
- Duplicate input rows are preserved in the result.
- An output column overwrites any input column of the same name. Other extra columns are allowed.
"""
