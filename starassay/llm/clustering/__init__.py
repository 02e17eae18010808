"""Centroid-based clustering of embedding vectors, with exact and reproducible results."""
