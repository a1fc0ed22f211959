"""Data operators: plain DataFrame-to-DataFrame functions with thresholds as parameters."""
