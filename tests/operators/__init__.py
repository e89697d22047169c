"""Operator tests, mostly checked against brute-force reference implementations."""
