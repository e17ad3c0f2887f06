"""Incremental staging of the event feed as a file stream."""
