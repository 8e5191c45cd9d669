"""Data quality: individual checks that return failing rows, the test suite, and broader audits."""
