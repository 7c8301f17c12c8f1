"""Readers and writers: landing files, delimited files, databases, streams and published tables."""
