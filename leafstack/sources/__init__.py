"""Readers for the input tables and their embedded JSON and CSV text."""
