"""Readers and writers for input tables, record files, exports and warehouse tables."""
