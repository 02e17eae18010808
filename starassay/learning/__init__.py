"""Models and thresholds fitted to the data as an alternative to handwritten rules."""
