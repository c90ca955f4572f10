"""DataFrame operators. Each takes DataFrames and parameters and returns a DataFrame.

Fact tables (bills, lines, purchases) may repeat rows verbatim; operators
filter first and then keep one row per key, so filters reach the scan.
"""
