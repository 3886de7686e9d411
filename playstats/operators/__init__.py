"""Reusable relational pieces: lookups, guarded joins, named aggregates and
sequence windows that scale past one partition."""
