"""Readers: stored tables, broker topics, capture files and the vendor registry."""
