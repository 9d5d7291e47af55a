"""I/O for declared tables, delimited text, JSON and directories on any Hadoop file system."""
