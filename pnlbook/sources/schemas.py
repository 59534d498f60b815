"""Declared schemas of the input tables and of the report histories.

Inputs are read with these schemas instead of inferring them, so a changed upstream
type fails at the scan. History schemas carry the limits of the report tables:
``not_null`` columns and maximum string lengths, checked before every write.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)

TRADES = T.StructType([
    T.StructField("ticket", T.LongType()),
    T.StructField("login", T.LongType()),
    T.StructField("cmd", T.IntegerType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("volume", T.IntegerType()),
    T.StructField("open_time", T.LongType()),
    T.StructField("open_price", T.DoubleType()),
    T.StructField("closing_time", T.LongType()),
    T.StructField("close_price", T.DoubleType()),
    T.StructField("profit", MONEY),
    T.StructField("commission", MONEY),
    T.StructField("storage", MONEY),
    T.StructField("modified_time", T.LongType()),
    T.StructField("note", T.StringType()),
])

# The log of the market trades' states: each lasts until the ticket's next one.
TRADE_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("valid_from", T.LongType()),
    T.StructField("ticket", T.LongType()),
    T.StructField("login", T.LongType()),
    T.StructField("cmd", T.IntegerType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("closing_time", T.LongType()),
    T.StructField("profit", MONEY),
    T.StructField("commission", MONEY),
    T.StructField("storage", MONEY),
])

# A state of a trade and how long it held.
TRADE_STATES = T.StructType([
    TRADE_CHANGES["ticket"],
    TRADE_CHANGES["valid_from"],
    T.StructField("valid_to", T.LongType()),
    *[TRADE_CHANGES[c] for c in ("login", "cmd", "symbol", "closing_time", "profit", "commission", "storage")],
])

USERS = T.StructType([
    T.StructField("login", T.LongType()),
    T.StructField("group_name", T.StringType()),
    T.StructField("agent_account", T.LongType()),
    T.StructField("player_id", T.StringType()),
    T.StructField("leverage", T.IntegerType()),
    T.StructField("registered_at", T.TimestampType()),
])

ACCOUNT_GROUPS = T.StructType([
    T.StructField("group_name", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("margin_call_level", T.IntegerType()),
])

INSTRUMENTS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("digits", T.IntegerType()),
    T.StructField("contract_size", T.DoubleType()),
    T.StructField("description", T.StringType()),
])

RATES = T.StructType([
    T.StructField("currency", T.StringType()),
    T.StructField("fx_to_eur", T.DoubleType()),
    T.StructField("updated_at", T.TimestampType()),
])

ACCOUNT_MAPPINGS = T.StructType([
    T.StructField("login", T.LongType()),
    T.StructField("currency", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("mapped_login", T.LongType()),
])

BALANCE_COLUMNS = (
    "deposits", "balance_from_bonus", "bonus", "balance_fixed", "inactivity_fee",
    "interest", "brokeree_fee", "open_trade_totals", "close_trade_totals",
)

ACCOUNT_PNL = T.StructType(
    [
        T.StructField("player_id", T.StringType()),
        T.StructField("login", T.LongType()),
        T.StructField("regulator", T.StringType()),
        T.StructField("ib_vs_retail", T.StringType()),
        T.StructField("currency", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in BALANCE_COLUMNS]
    + [T.StructField("equity", T.DoubleType())]
)

HIST_ACCOUNT_PNL = T.StructType([T.StructField("effective_date", T.DateType())] + ACCOUNT_PNL.fields)

HIST_DAILY_PNL = T.StructType([
    T.StructField("effective_date", T.DateType()),
    T.StructField("regulator", T.StringType()),
    T.StructField("ib_vs_retail", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("closed_pnl", T.DoubleType()),
    T.StructField("open_pnl", T.DoubleType()),
])

HIST_SYMBOL_PNL = T.StructType([
    T.StructField("effective_date", T.DateType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("closed_pnl", T.DoubleType()),
    T.StructField("open_pnl", T.DoubleType()),
])

HIST_UNREALISED_PNL = T.StructType([
    T.StructField("effective_date", T.DateType()),
    T.StructField("currency", T.StringType()),
    T.StructField("unrealised_pnl", T.DoubleType()),
])

LIVE_ACCOUNT_PNL = T.StructType([
    T.StructField("login", T.LongType()),
    T.StructField("pnl_change", T.DoubleType()),
    T.StructField("equity_eur", T.DoubleType()),
    T.StructField("effective_period", T.StringType()),
])

INPUT_SCHEMAS = {
    "trades": TRADES,
    "trade_changes": TRADE_CHANGES,
    "users": USERS,
    "account_groups": ACCOUNT_GROUPS,
    "instruments": INSTRUMENTS,
    "live_rates": RATES,
    "fx_rates": RATES,
    "account_mappings": ACCOUNT_MAPPINGS,
    "hist_daily_pnl": HIST_DAILY_PNL,
    "hist_account_pnl": HIST_ACCOUNT_PNL,
    # Optional: an existing account view, used in place of the ledger when supplied.
    "account_pnl": ACCOUNT_PNL,
}


@dataclass(frozen=True)
class HistoryTable:
    """A dated report history: schema, NOT NULL columns, string limits and key."""

    name: str
    schema: T.StructType
    not_null: tuple[str, ...]
    max_length: dict[str, int] = field(default_factory=dict)
    key: tuple[str, ...] = ()
    # Order of rows within each written file (no global sort, so no extra shuffle).
    sort: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


# The four nightly histories with the limits of their table definitions.
HISTORY_TABLES = {
    "hist_unrealised_pnl": HistoryTable(
        "hist_unrealised_pnl", HIST_UNREALISED_PNL,
        not_null=("effective_date", "currency"),
        max_length={"currency": 6},
        key=("effective_date", "currency"),
    ),
    "hist_account_pnl": HistoryTable(
        "hist_account_pnl", HIST_ACCOUNT_PNL,
        not_null=("effective_date", "login", "regulator"),
        max_length={"regulator": 16, "ib_vs_retail": 8, "currency": 16},
    ),
    "hist_daily_pnl": HistoryTable(
        "hist_daily_pnl", HIST_DAILY_PNL,
        not_null=("effective_date", "regulator", "ib_vs_retail", "currency"),
        max_length={"regulator": 16, "ib_vs_retail": 16, "currency": 16},
    ),
    "hist_symbol_pnl": HistoryTable(
        "hist_symbol_pnl", HIST_SYMBOL_PNL,
        not_null=("effective_date", "currency", "closed_pnl"),
        max_length={"symbol": 16, "currency": 16},
        sort=("symbol", "currency"),
    ),
}


# Ledger rows the P&L reports leave out, with the first reason, kept per business date.
LEDGER_QUARANTINE = HistoryTable(
    "ledger_quarantine",
    T.StructType([
        T.StructField("effective_date", T.DateType()),
        T.StructField("ticket", T.LongType()),
        T.StructField("login", T.LongType()),
        T.StructField("cmd", T.IntegerType()),
        T.StructField("reason", T.StringType()),
    ]),
    not_null=(),
)
