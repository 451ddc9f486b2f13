"""Readers of the input tables and raw feed files, and writers of the output tables."""
