"""Document quality filtering using gradient-boosted trees trained on text statistics."""
