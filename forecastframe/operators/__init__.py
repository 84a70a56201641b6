"""Composable DataFrame transformations. Time series are represented in one of three layouts:

slots
    One row per series and position: the key columns, ``pos`` and ``value``.
points
    One row per series: ``points``, its observed slots in order as ``ARRAY<STRUCT<pos, value>>``.
series
    One row per series: ``first_pos`` and ``vals``, a dense array starting at that position.

Operators on points and series work row by row and preserve their input columns, so they
need no key column names and no shuffle.
"""
