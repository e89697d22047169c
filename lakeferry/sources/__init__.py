"""Data sources and sinks: files, snapshots, databases and message topics."""
