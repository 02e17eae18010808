"""Benchmark decontamination: remove evaluation benchmark text from a training corpus."""
