"""Relational building blocks shared by the analytics."""
