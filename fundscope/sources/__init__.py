"""Readers and writers: stored tables, landed archives, web pages and HTTP sources."""
