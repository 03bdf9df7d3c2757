"""Jobs and reports, one package per domain.

The modules in each package take and return DataFrames. The package's ``queries`` module runs them
with their standard parameters on a directory of input tables.
"""
