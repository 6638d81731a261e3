"""Readers for input tables and landing directories."""
