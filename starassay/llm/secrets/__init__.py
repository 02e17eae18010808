"""Detect credentials in documents, including inside arbitrarily nested encodings."""
