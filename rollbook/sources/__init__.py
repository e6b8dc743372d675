"""Readers and writers: files, CSV text, workbooks, snapshots and stored tables."""
