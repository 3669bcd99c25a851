"""Readers and writers: landed JSON files, JSON Lines, catalog tables."""
