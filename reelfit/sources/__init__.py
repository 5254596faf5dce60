"""Readers for input tables, text files and zip archives."""
