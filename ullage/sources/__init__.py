"""Readers and writers for input tables, CSV sheets, historian responses, snapshots and reports."""
