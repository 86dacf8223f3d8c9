"""Shared column expressions for exact decimals, timezone-naive timestamps and strings."""
