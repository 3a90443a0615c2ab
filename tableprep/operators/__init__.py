"""Operators that take a DataFrame of any schema and compose with ``DataFrame.transform``."""
