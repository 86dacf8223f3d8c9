"""Ledger changes. Each takes a `Ledger` and a batch of requests and returns a `ChangeSet`."""
