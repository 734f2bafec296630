"""Readers and writers: the landed source tables, workbooks and CSV star exports."""
