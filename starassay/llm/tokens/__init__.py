"""Tokenization: encoding, decoding, token counting and packing into training sequences."""
