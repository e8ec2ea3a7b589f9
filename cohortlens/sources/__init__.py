"""Readers and writers. Paths are always passed as arguments and may be on any Hadoop-compatible file system."""
