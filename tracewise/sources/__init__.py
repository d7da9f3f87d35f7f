"""Reading and writing the registry, the snapshot store, replies and reports."""
