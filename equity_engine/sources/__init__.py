"""Readers and writers: landing tables, price CSV files, workbooks, statements, stored tables."""
