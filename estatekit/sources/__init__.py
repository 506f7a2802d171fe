"""Readers and writers: table folders, change-list sheets, JDBC queries and table sinks."""
