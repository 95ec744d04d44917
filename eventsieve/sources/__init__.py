"""Readers and writers: the input tables, the log stream and the versioned aggregate table."""
