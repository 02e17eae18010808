"""Detector pipelines composed from operators. Plans compute results; ``jobs`` write them."""
