"""Readers and parsers for events, star lists and profiles."""
