"""Readers and writers for the quote tables."""
