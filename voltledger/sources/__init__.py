"""I/O for input tables, raw files, versioned table folders and scratch space."""
