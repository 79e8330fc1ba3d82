"""Readers for tables, folders and citation files."""
