"""Data modelling patterns implemented as reusable DataFrame transformations.

Operators are domain-agnostic: keys, periods and measures are passed as arguments.
"""
