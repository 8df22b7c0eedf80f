"""Lightweight statistical models that explain the results or prioritise records for review."""
