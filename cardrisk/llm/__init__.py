"""Operators that turn a raw text corpus into training data for language models.

Each operator takes and returns DataFrames; `queries` applies them to a data folder. Nothing else in the library
depends on this package.

These conventions apply to every operator, unless its docstring says otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Every input row gets a result, including duplicates and rows with a null id. Empty input produces empty output.
- Columns that an operator does not reference are ignored. Operators prefixed with `with_` add columns to the input,
  overwriting any existing column with the same name.
"""
