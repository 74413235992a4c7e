"""Readers and writers: recorded endpoint pages, bronze files, silver, results."""
