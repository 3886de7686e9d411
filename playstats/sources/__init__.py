"""Readers, raw event-file parsing and writers."""
