"""The analyses. Each function takes DataFrames and returns a DataFrame.

Every module keeps, next to each analysis, a DuckDB statement that states the
same result independently; the tests compare the two.
"""
