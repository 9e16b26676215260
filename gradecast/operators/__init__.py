"""Stateless DataFrame transformations, independent of storage paths."""
