"""Data quality audits that identify and explain dropped, merged or incorrect data in a refresh."""
