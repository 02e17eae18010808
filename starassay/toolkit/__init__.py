"""Helpers that know nothing about stars: skew-proof joins and windows, scratch space, tables."""
