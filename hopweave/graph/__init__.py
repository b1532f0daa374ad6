"""Graph operators.

A graph is a table of directed edges ``(src, dst)`` with non-null 64-bit ids; duplicate edges and
self-loops are allowed. :mod:`hopweave.graph.edges` builds one from raw rows or adjacency lists.
"""
