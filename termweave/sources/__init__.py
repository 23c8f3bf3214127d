"""Readers and writers: stored tables, delimited text, JSON arrays and the graph's JSON form."""
