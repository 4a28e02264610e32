"""Readers and writers: delivered files, staged documents, stored tables, CSV, JDBC."""
