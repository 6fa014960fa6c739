"""Readers and writers: file tables, text directories and text sinks."""
