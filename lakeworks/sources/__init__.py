"""Readers and writers: files, lakes, catalog tables, databases and paged documents."""
