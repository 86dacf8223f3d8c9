"""High-water marks for the ledger's three id sequences.

Ids are never reused. Rows are deleted only when a table is overwritten, and every commit that
overwrites a table also records its maximum ids.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shareledger.functions.decimals import zero_if_null
from shareledger.operators.joins import union_all
from shareledger.operators.keys import assign_keys
from shareledger.plans.selections import TRADE_ORDER
from shareledger.sources.ledger import Ledger
from shareledger.sources.schemas import USED_IDS

# The tables and columns that use each id sequence. The first table is where its ids are registered.
ID_COLUMNS = {
    "shareholder_id": {
        "shareholder": ["shareholder_id"],
        "direct_holder": ["direct_holder_id"],
        "company": ["company_id"],
        "trade": ["buyer_id", "seller_id"],
    },
    "stock_id": {
        "stock_listing": ["stock_id"],
        "company": ["stock_id"],
        "shares_authorized": ["stock_id"],
        "stock_price": ["stock_id"],
        "trade": ["stock_id"],
    },
    "trade_id": {"trade": ["trade_id"]},
}


def key_high_water_marks(ledger: Ledger) -> DataFrame:
    """Return each sequence's maximum registered id and a `next_id` above all ids ever used."""
    return union_all(_high_water_mark(ledger, key_name) for key_name in ID_COLUMNS)


def get_max_id(ledger: Ledger, key_name: str) -> int:
    """Return the maximum id ever used for `key_name` in any table, or zero if there is none."""
    return _high_water_mark(ledger, key_name).first().next_id - 1


def build_used_id_records(
    ledger: Ledger, overwritten_tables: Iterable[str]
) -> dict[str, DataFrame]:
    """Build the high-water mark rows a commit appends to prevent reuse of deleted ids."""

    def get_table_max_ids(table: str) -> DataFrame:
        max_ids = [
            F.struct(F.lit(key_name), F.max(F.greatest(F.lit(None), *tables[table])))
            for key_name, tables in ID_COLUMNS.items()
            if table in tables
        ]
        return ledger[table].agg(F.array(*max_ids).alias("ids")).select(F.inline("ids"))

    high_water_marks = [
        get_table_max_ids(table).toDF("key_name", "max_id")
        for table in overwritten_tables
    ]
    return {USED_IDS: union_all(high_water_marks)} if high_water_marks else {}


def _high_water_mark(ledger: Ledger, key_name: str) -> DataFrame:
    primary_table = next(iter(ID_COLUMNS[key_name]))

    def select_ids(table: str, columns: list[str]) -> DataFrame:
        df = ledger[table]
        if table == "trade":
            # Use per-column maxima so aggregate pushdown, if enabled, reads them from file footers.
            df = df.agg(*[F.max(column).alias(column) for column in columns])
        is_registered = F.lit(table == primary_table).alias("registered")
        return df.select(F.greatest(F.lit(None), *columns).alias("id"), is_registered)

    historical_ids = (
        ledger[USED_IDS]
        .filter(F.col("key_name") == key_name)
        .select("max_id")
        .toDF("id")
    )
    ids = union_all(
        [
            *(select_ids(*entry) for entry in ID_COLUMNS[key_name].items()),
            historical_ids,
        ]
    )
    return ids.agg(
        F.lit(key_name).alias("key_name"),
        F.max(F.when(F.col("registered"), F.col("id"))).alias("max_id"),
        (zero_if_null(F.max("id")) + 1).alias("next_id"),
    )


def renumber_trades(ledger: Ledger) -> DataFrame:
    """Assign each trade a consecutive `new_trade_id` in time order, above all existing ids."""
    trades = ledger.trade.select(*TRADE_ORDER)
    row_count, max_id = trades.agg(
        F.count("*"), zero_if_null(F.max("trade_id"))
    ).first()
    renumbered = assign_keys(
        trades, TRADE_ORDER, max_id, "new_trade_id", row_count=row_count
    )
    return renumbered.select("trade_id", "new_trade_id")
