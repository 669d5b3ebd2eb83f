"""Readers for the raw line tables, the broker topics and the keyed write logs."""
