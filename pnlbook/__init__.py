"""pnlbook: profit-and-loss reporting for a retail broker's trade ledger, on Spark.

The package turns a trade ledger, its account dimensions and two rate tables into
the broker's live P&L, nightly snapshots by segment, instrument, currency and account,
each account's P&L change over several periods, and data-quality audits. Every report
is a lazy DataFrame built from the tables of a :class:`~pnlbook.sources.book.Book`.
"""

from pnlbook.settings import ReportSettings

__all__ = ["ReportSettings"]
