"""DataFrame transformations that make up the steps of both detectors."""
