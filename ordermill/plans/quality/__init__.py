"""Data quality: the order validation suite, plus profiling and anomaly detection for issues it does not cover."""
