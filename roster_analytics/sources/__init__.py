"""Readers and writers for stored tables, documents, websites and published results."""
