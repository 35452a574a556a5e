"""Readers: stored tables, delimited and key/value text, access logs, binary records."""
