"""Readers and writers for reports, drug lists, series, pairs and stored tables."""
