"""Readers and writers: landed tables and files, topics, the archive table."""
