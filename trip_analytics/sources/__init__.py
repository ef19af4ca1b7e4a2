"""Readers and writers for trip feeds, zone files and stored trip tables."""
