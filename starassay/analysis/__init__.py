"""Analytical queries on detector output: related accounts, accuracy and missed patterns."""
