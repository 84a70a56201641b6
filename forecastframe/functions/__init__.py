"""Row-level expressions composed from Spark's built-in functions.

Array helpers take and return Spark SQL strings: nested lambdas are more readable that way, and
parsing one string is far cheaper than making hundreds of ``Column`` calls.
"""
