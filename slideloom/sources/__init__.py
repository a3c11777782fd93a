"""Data readers and writers. Writers are append-only and never overwrite or delete files."""
