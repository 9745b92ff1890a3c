"""Readers and writers for the tables, files and folders the jobs use."""
