"""Find credentials in text, those in several parts included, with built-in functions only.

Some secrets show by themselves: a value assigned to a name such as ``password``, an access key
identifier, a long hexadecimal string. Others don't: a random string of 40 letters, an account name, a
service address. Each of these is one part of a credential, and harmless text is full of them, so such a
weak candidate is reported only where the parts that complete it stand in the same scope:

- ``secret``, a random string, with an identifier;
- ``identifier``, a client or account id, with a secret;
- ``endpoint``, a service address, with both.

Scopes are stretches between blank lines. A text's scopes and parts are intervals in order of place, so
parts are joined to their scope while the text is gone through once, and no pairs are formed. Parts that
show by themselves complete weak ones too, and are reported wherever they are.

Positions count characters (code points). A null text is empty. Rows are judged one by one, whatever
their ids, and every other column stays as it is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The letters ahead of the names let the search skip most places quickly.
ASSIGNED = r"""(?=[PpSsTtAa])(?i:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+)"""
# Credentials that show by themselves, in the order in which equal starts are listed.
STRONG = {
    "assign": ASSIGNED,
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
}
_NAME = r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
LEAST_VALUE = 12
# 40 letters, digits, + and / with upper and lower case and digits among them.
_RANDOM = (r"(?<![A-Za-z0-9+/=])(?=[A-Za-z0-9+/]{0,39}[0-9])(?=[A-Za-z0-9+/]{0,39}[A-Z])(?=[A-Za-z0-9+/]{0,39}[a-z])"
           r"[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])")
WEAK = {
    # Assigned values are matched too, so that none is taken for a free-standing string.
    "secret": f"{ASSIGNED}|{_RANDOM}",
    "identifier": r"""(?=[CcAaTtUu])(?i:(?:client|account|tenant|user|access_?key)_?(?:id|name)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@_.-]+)""",
    "endpoint": r"""(?i:(?:https?|ftp|jdbc:[a-z]+|postgres|postgresql|mysql|mongodb|amqp|redis)://[^\s"'<>]+)""",
}
KINDS = [*STRONG, *WEAK]
_SPAN = "struct<start: long, kind: int, end: long>"
SPANS = f"array<{_SPAN}>"
_BLOCK = 512


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the lambdas in ``body`` name it."""
    return F.transform(F.array(value), body)[0]


def _totals(numbers: Column, start: Column) -> Column:
    grown = lambda done, size: F.struct((done.total + size).alias("total"),
                                        F.concat(done.totals, F.array(done.total + size)).alias("totals"))
    empty = F.struct(start.alias("total"), F.array().cast("array<long>").alias("totals"))
    return F.aggregate(numbers, empty, grown, lambda done: done.totals)


def running_totals(sizes: Column) -> Column:
    """Every number of an array plus all before it.

    Appending to an array copies it, so long arrays are added up in blocks.
    """
    zero = F.lit(0).cast("long")

    def added(blocks: Column) -> Column:
        sums = F.transform(blocks, lambda block: F.aggregate(block, zero, lambda done, size: done + size))
        before = F.slice(F.concat(F.array(zero), _totals(sums, zero)), 1, F.size(blocks))
        return F.flatten(F.zip_with(blocks, before, _totals))

    def cut(numbers: Column) -> Column:
        last = F.ceil(F.size(numbers) / _BLOCK).cast("int") - 1
        return F.transform(F.sequence(F.lit(0), last), lambda b: F.slice(numbers, b * _BLOCK + 1, _BLOCK))

    whole = _bound(sizes, lambda numbers: _bound(cut(numbers), added))
    return F.when(F.size(sizes) > 0, whole).otherwise(F.array().cast("array<long>"))


def matches(text: Column, pattern: str) -> Column:
    """The pattern's matches, left to right: an array of ``start``, ``end`` and ``found``."""

    def placed(found: Column) -> Column:
        between = F.slice(F.split(text, pattern), 1, F.size(found))
        sizes = F.zip_with(found, between, lambda hit, gap: (F.length(gap) + F.length(hit)).cast("long"))
        return F.zip_with(found, running_totals(sizes), lambda hit, end: F.struct(
            (end - F.length(hit)).alias("start"), end.alias("end"), hit.alias("found")))

    spans = _bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast("array<struct<start: long, end: long, found: string>>"))


def _spans(hits: Column, kind: str, offset: Column) -> Column:
    return F.transform(hits, lambda hit: F.struct(
        (hit.start + offset).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (hit.end + offset).alias("end")))


def strong_spans(text: Column, kind: str) -> Column:
    """Where the text holds credentials of a kind that shows by itself."""
    hits = matches(text, STRONG[kind])
    if kind == "assign":
        # What is left without the name and its mark is the value.
        hits = F.filter(hits, lambda hit: F.length(F.regexp_replace(hit.found, _NAME, "")) >= LEAST_VALUE)
    return _spans(hits, kind, F.lit(0))


def linked_spans(text: Column) -> Column:
    """Where the text holds weak candidates, in scopes that hold the parts which complete them."""
    none = F.array().cast(SPANS)

    def joined(scope: Column, offset: Column) -> Column:
        has_identifier = scope.rlike(f"{STRONG['access']}|{WEAK['identifier']}")
        has_secret = scope.rlike(f"{WEAK['secret']}|{STRONG['hex']}")
        free = F.filter(matches(scope, WEAK["secret"]), lambda hit: ~hit.found.rlike("[:=]"))
        parts = F.concat(_spans(free, "secret", offset), _spans(matches(scope, WEAK["identifier"]), "identifier", offset),
                         _spans(matches(scope, WEAK["endpoint"]), "endpoint", offset))
        return F.when(has_identifier & has_secret, parts).otherwise(none)

    scopes = F.split(text, r"(?<=\n\r?\n)")
    sizes = F.transform(scopes, lambda scope: F.length(scope).cast("long"))
    starts = F.zip_with(running_totals(sizes), sizes, lambda end, size: end - size)
    possible = text.rlike(f"{STRONG['access']}|{WEAK['identifier']}")
    return F.when(possible, F.flatten(F.zip_with(scopes, starts, joined))).otherwise(none)


def find_credentials(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with ``credentials``: an array of ``start``, ``kind`` (its place in ``KINDS``) and ``end``, in that order."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = F.concat(*[strong_spans(text, kind) for kind in STRONG], linked_spans(text))
    return docs.withColumn("credentials", F.array_sort(found))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s.kind], s.start, s.end)), ",")
