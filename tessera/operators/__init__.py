"""Relational operators over trips, words, documents and points."""
