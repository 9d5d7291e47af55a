"""DataFrame operators that take column names as arguments and work on any table."""
