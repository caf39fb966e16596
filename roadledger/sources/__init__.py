"""Readers and writers: input tables, deliveries, zones, staging, fact store."""
