"""Counting, joining, merging and reshaping steps over DataFrames."""
