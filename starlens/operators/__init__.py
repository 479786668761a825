"""DataFrame operators.  Each takes and returns DataFrames, creates no
session, collects nothing to the driver and uses no Python UDF."""
