"""Data I/O: table schemas, ledger directories, commits and scratch storage."""
