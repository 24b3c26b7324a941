"""Readers of the input tables and writers of snapshots and export files."""
