"""Data readers and writers. Every location is a path or URI on a file system that Spark supports."""
