"""Sparse matrix operators.

A matrix is a table of ``(i, j, v)`` entries in coordinate (COO) format, with no stored shape.
Entries with a null field or a non-finite value are ignored. Entries at the same coordinate are
summed into one *cell*, which is retained even if its value is zero.
"""
