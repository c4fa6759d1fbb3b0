"""Incremental loads over dump files as they arrive."""
