"""Read-only reports. Each takes a `Ledger` and returns a DataFrame."""
