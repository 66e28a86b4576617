"""Readers and writers: stored tables, text-line files, JDBC."""
