"""Generic DataFrame transformations, independent of the trial and machine domains.

They take column names as parameters. Names that start with an underscore are reserved for temporary columns.
"""
