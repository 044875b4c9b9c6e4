"""Readers and writers for the comment export, saved vectors, word lists and results."""
