"""Readers and writers: JSON lines, versioned file tables, message logs and JDBC."""
