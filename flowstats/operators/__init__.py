"""DataFrame operators: packet validation, frame usage, reports, snapshots and Bloom filters."""
