"""DataFrame operators: each takes DataFrames and column names and returns a DataFrame.

They hold no table names or paths, so the same operator serves any table.
"""
