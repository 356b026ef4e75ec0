"""I/O for partitioned stores, the catalog, JSON documents, snapshots and scratch space."""
