"""Batch analyses.

Each module defines DataFrame transformations and the named queries that apply them to a directory of tables. In all
modules, days are UTC days, tickers and sectors are compared by exact string match, and NaN or infinite prices are
treated as missing.
"""
