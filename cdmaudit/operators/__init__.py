"""Reusable table operators: counting, masking, lookups, intervals, hierarchy and cohorts.

Each takes and returns DataFrames and is lazy; column names are parameters, so the counting
operators work on any table, not only clinical ones.
"""
