"""Jobs that read the named tables and return results as DataFrames."""
