"""Readers and writers: stored tables, text files, word-list files and count sinks."""
