"""Relational building blocks over ratings, catalogue and factor tables."""
