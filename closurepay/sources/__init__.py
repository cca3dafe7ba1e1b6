"""Readers and writers: landed files and catalog tables."""
