"""Relational operators Spark lacks as built-ins: range joins and per-group ranking."""
