"""Business rules as Spark column expressions.

Everything here is a built-in expression, so it stays inside whole-stage code
generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ledger command codes.
BUY, SELL, BALANCE, CREDIT = 0, 1, 6, 7
MARKET_CMDS = (BUY, SELL)
CASH_CMDS = (BALANCE, CREDIT)
PNL_CMDS = (BUY, SELL, BALANCE, CREDIT)

# Balance-entry notes that the live chart counts as P&L: SQL LIKE patterns,
# matched case-sensitively.
LIVE_NOTE_PATTERNS = ("%IAC%", "INT01", "INT001", "%balance from bonus%", "balance fixed", "fee #%")

# Account buckets of balance entries, with the LIKE pattern that selects each, in the
# order they are tried and matched in any ASCII letter case. The same five patterns
# are the list that the nightly segment report counts as P&L; unmatched balance
# entries are deposits and withdrawals.
BALANCE_BUCKETS = (
    ("inactivity_fee", "%IAC%"),
    ("interest", "%INT0%"),
    ("balance_from_bonus", "%balance from bonus%"),
    ("balance_fixed", "%balance fixed%"),
    ("brokeree_fee", "%fee #%"),
)
DEPOSITS = "deposits"
# Every account bucket a balance entry can land in.
CASH_BUCKETS = (DEPOSITS,) + tuple(bucket for bucket, _ in BALANCE_BUCKETS)

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_lower(c: str | Column) -> Column:
    """Lower-case ASCII letters only; other characters are left as they are."""
    return F.translate(col(c), _UPPER, _LOWER)


def contains_test(group_name: str | Column) -> Column:
    """Group names containing ``test`` in any letter case mark test accounts."""
    return ascii_lower(group_name).contains("test")


def is_reportable(group_name: str | Column, currency: str | Column) -> Column:
    """Counted by the P&L reports: a known, non-test group with a currency."""
    g, c = col(group_name), col(currency)
    return F.coalesce(g.isNotNull() & ~contains_test(g) & c.isNotNull(), F.lit(False))


def regulator(group_name: str | Column) -> Column:
    """``SI`` when the group name starts with upper-case ``SI``, else ``CY``."""
    return F.when(F.substring(col(group_name), 1, 2) == "SI", "SI").otherwise("CY")


def ib_vs_retail(agent_account: str | Column) -> Column:
    """``IB`` for accounts brought in by an introducing broker, else ``RETAIL``."""
    return F.when(col(agent_account) > 0, "IB").otherwise("RETAIL")


def net_amount(prefix: str = "") -> Column:
    """profit + commission + storage; NULL when any part is NULL."""
    return F.col(prefix + "profit") + F.col(prefix + "commission") + F.col(prefix + "storage")


def trade_state(closing_time: str | Column = "closing_time") -> Column:
    ct = col(closing_time)
    return F.when(ct == 0, "open").when(ct > 0, "closed")


def is_market(cmd: str | Column = "cmd") -> Column:
    return col(cmd).isin(*MARKET_CMDS)


def is_open(closing_time: str | Column = "closing_time") -> Column:
    return col(closing_time) == 0


def is_closed(closing_time: str | Column = "closing_time") -> Column:
    return col(closing_time) > 0


def live_note_match(note: str | Column = "note") -> Column:
    """The live chart's case-sensitive pattern list; false for a NULL note."""
    n = col(note)
    hit = n.like(LIVE_NOTE_PATTERNS[0])
    for pattern in LIVE_NOTE_PATTERNS[1:]:
        hit = hit | n.like(pattern)
    return F.coalesce(hit, F.lit(False))


def balance_bucket(note: str | Column = "note") -> Column:
    """Account bucket of a balance entry's note; unmatched and NULL notes are deposits."""
    folded = ascii_lower(note)
    expr = None
    for bucket, pattern in BALANCE_BUCKETS:
        cond = folded.like(pattern.lower())
        expr = F.when(cond, bucket) if expr is None else expr.when(cond, bucket)
    return expr.otherwise(DEPOSITS)


def entry_bucket(cmd: str | Column = "cmd", note: str | Column = "note") -> Column:
    """Bucket of a cash ledger row: ``bonus`` for credit, the note's bucket for balance."""
    return F.when(col(cmd) == CREDIT, "bonus").when(col(cmd) == BALANCE, balance_bucket(note))


def nightly_note_match(cmd: str | Column = "cmd", note: str | Column = "note") -> Column:
    """Cash rows the nightly segment report counts: all credit, and balance rows in a P&L bucket."""
    c = col(cmd)
    return (c == CREDIT) | ((c == BALANCE) & (balance_bucket(note) != DEPOSITS))


def closed_contribution() -> Column:
    """A closed row's share of the cumulative segment P&L, in the account currency.

    Market trades add their net (NULL when a part is NULL), credit rows and P&L
    balance rows add their profit, other balance rows add 0.
    """
    cmd = F.col("cmd")
    return (
        F.when(is_market(cmd), net_amount())
        .when(cmd == CREDIT, F.col("profit"))
        .when((cmd == BALANCE) & (balance_bucket() != DEPOSITS), F.col("profit"))
        .otherwise(F.lit(0).cast("decimal(20,4)"))
    )


def booked_today(day_start: int, cutoff: int) -> Column:
    """Cash rows closed after midnight and stamped after the cutoff of the business day."""
    return (F.col("closing_time") > day_start) & (F.col("modified_time") > cutoff)


def utc_day(epoch: str | Column = "closing_time") -> Column:
    """The UTC calendar date of an epoch-seconds column, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(col(epoch) / 86400).cast("int"))


def round_half_up(c: str | Column, scale: int = 2) -> Column:
    """Round a decimal half away from zero, never banker's rounding."""
    return F.round(col(c), scale).cast("double")


def to_eur(amount: str | Column, rate: str | Column = "fx_to_eur") -> Column:
    """Convert an amount with a rate given in currency units per EUR."""
    return col(amount).cast("double") / col(rate)


def eur_decimal(amount: str | Column, rate: str | Column = "fx_to_eur") -> Column:
    """:func:`to_eur` as a decimal, for amounts that are rounded afterwards.

    The quotient has twelve places, so that 20.45 / 4.3098 = 4.7449998... stays below the tie
    and 0.42 / 1.12 is exactly 0.375. Amounts keep six places and rates ten.
    """
    return col(amount).cast("decimal(22,6)") / col(rate).cast("decimal(18,10)")


def money(c: str | Column) -> Column:
    """Final report value: a double."""
    return col(c).cast("double")


def zero_if_null(c: str | Column) -> Column:
    return F.coalesce(col(c), F.lit(0))


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))
