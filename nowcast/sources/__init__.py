"""Readers with declared schemas and writers with schema contracts and keyed upserts."""
