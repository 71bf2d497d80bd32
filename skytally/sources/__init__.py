"""Readers and writers for feeds, datasets, landing folders, partitioned tables, the catalog and map exports."""
