"""Whole jobs built from the operators, and entry points over a directory of tables."""
