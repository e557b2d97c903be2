"""Readers and writers for input tables, measurement files, saved models and versioned outputs."""
