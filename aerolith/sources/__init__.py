"""Readers and writers for landed tables, raw documents and message topics."""
