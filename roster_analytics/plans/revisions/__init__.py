"""Incremental merges and change tracking for revisions to provisional candidate lists."""
