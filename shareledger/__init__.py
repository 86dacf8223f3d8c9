"""Share-ledger analytics on PySpark: positions, ownership, trading and ledger changes."""

from shareledger.sources.ledger import Ledger

__all__ = ["Ledger"]
