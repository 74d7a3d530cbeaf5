"""Reading and writing the archive: fixed-width layouts, readers and writers,
parsed metadata, the typed year-partitioned archive, revision merges,
quarantine and the yearly CSV delivery format."""
