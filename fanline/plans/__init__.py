"""Sink specs, the catalog warehouse, commits, the destination catalog and table maintenance."""
