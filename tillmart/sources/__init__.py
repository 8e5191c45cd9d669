"""Data sources and storage: schema definitions, readers and the table store."""
