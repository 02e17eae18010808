"""Rerunnable batch jobs that write their results as tables under an output directory."""
