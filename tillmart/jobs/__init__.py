"""Scheduled batch jobs to extract, build, refresh, publish, partition, bucket and export tables."""
