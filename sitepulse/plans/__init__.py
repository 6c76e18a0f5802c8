"""Named queries and jobs, one module per domain.

Each public job takes ``(spark, root)`` (``root`` is the folder holding the
tables) plus optional parameters, and returns a DataFrame.  The transforms
underneath take DataFrames, so they compose with streams and tests alike.
"""
