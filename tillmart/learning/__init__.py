"""Machine learning models trained on the marts and evaluated on held-out data."""
