"""Readers and writers for the time-clock tables."""
