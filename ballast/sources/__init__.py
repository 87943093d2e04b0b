"""Readers and writers for tables, CSV directories, models and the registry on any Hadoop file system."""
