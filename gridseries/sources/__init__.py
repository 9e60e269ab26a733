"""Readers for input tables, folders of files, workbooks and incoming CSV files."""
