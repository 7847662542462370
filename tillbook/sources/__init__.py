"""Readers and writers for uploaded files, stored tables, snapshots, exports and databases."""
