"""Table operators: source-agnostic DataFrame transformations.

Column names must be plain identifiers, so rename file headers first. Names that start with an underscore are
reserved for the operators' temporary columns.
"""
