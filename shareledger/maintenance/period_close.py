"""Close a period by archiving its trades and carrying positions forward as opening balances."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shareledger.changes.ids import get_max_id
from shareledger.functions.decimals import SHARES
from shareledger.functions.times import timestamp_ntz_literal
from shareledger.operators.keys import assign_keys
from shareledger.plans.positions import balances
from shareledger.sources.ledger import Ledger
from shareledger.sources.schemas import conform_to_schema
from shareledger.sources.scratch import materialize_with_count

ARCHIVE_TABLE = "archived_trade"


def close_period(ledger: Ledger, cutoff_date: date) -> tuple[DataFrame, DataFrame]:
    """Split trades at the start of `cutoff_date` and return the archived and live trades.

    Each non-zero position over the archived trades becomes an opening balance row at the cutoff,
    with its holder on one side and a null counterparty, so all positions are preserved. Opening
    rows do not precede the cutoff, so the operation is idempotent.
    """
    is_before_cutoff = F.col("transaction_time") < timestamp_ntz_literal(cutoff_date)
    archived = ledger.trade.filter(is_before_cutoff)
    holder = F.col("shareholder_id")
    position = F.col("shares")
    error_msg = F.format_string(
        "holder %d's position in stock %d fits no trade", holder, "stock_id"
    )
    opening_balances, row_count = materialize_with_count(
        balances(archived)
        .filter(position != 0)
        .select(
            "stock_id",
            holder,
            timestamp_ntz_literal(cutoff_date).alias("transaction_time"),
            F.coalesce(
                F.abs(position).try_cast(SHARES), F.raise_error(error_msg)
            ).alias("shares"),
            F.when(position > 0, holder).alias("buyer_id"),
            F.when(position < 0, holder).alias("seller_id"),
        )
    )
    max_id = get_max_id(ledger, "trade_id")
    opening_trades = assign_keys(
        opening_balances,
        ["stock_id", "shareholder_id"],
        max_id,
        "trade_id",
        row_count=row_count,
    )
    return archived, ledger.trade.filter(~is_before_cutoff).unionByName(
        conform_to_schema("trade", opening_trades)
    )
