"""Readers: declared table schemas, delimited text, streams of lines and topic records, a custom line source."""
