"""Readers and writers: stored API pages, record flattening, JSON Lines snapshots, catalog tables and exports."""
