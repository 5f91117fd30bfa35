"""Readers and writers of the scan exports, the score table and the department list."""
