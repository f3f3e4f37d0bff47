"""Readers and writers: GTFS archives, POI documents, factor CSV, snapshots."""
