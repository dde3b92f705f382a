"""Readers and writers with explicit schemas: input tables, CSV exchange and the versioned index."""
