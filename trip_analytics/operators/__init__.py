"""Relational building blocks over trip DataFrames."""
