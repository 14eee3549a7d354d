"""Text corpus preparation for language model training. Nothing else in the library depends on this package.

Operators take and return DataFrames. Columns added by an operator overwrite input columns of the
same name; all other columns pass through unchanged.
"""
