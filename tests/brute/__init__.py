"""Brute-force reference implementations of the jobs: plain loops over small tables, sharing no library code."""
