"""Readers for input tables, delimited files, zip archives and HTTP sources."""
