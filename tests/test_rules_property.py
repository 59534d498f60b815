"""Note classification against a plain-Python statement of the same rules, on generated notes."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pnlbook.functions import rules as R

# Fragments that the rules look for, their near misses and other text (all invented for the test).
FRAGMENTS = ["IAC", "iac", "Iac", "INT0", "int0", "INT01", "INT001", "balance from bonus", "Balance From Bonus",
             "balance fixed", "BALANCE FIXED", "fee #", "Fee #", "fee#", " ", "x", "1", "é", "İ", "ı", "#"]


def ascii_lower(s: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in s)


def expected(note):
    if note is None:
        return "deposits", False
    low = ascii_lower(note)
    bucket = ("inactivity_fee" if "iac" in low else "interest" if "int0" in low
              else "balance_from_bonus" if "balance from bonus" in low else "balance_fixed" if "balance fixed" in low
              else "brokeree_fee" if "fee #" in low else "deposits")
    live = ("IAC" in note or note in ("INT01", "INT001") or "balance from bonus" in note
            or note == "balance fixed" or note.startswith("fee #"))
    return bucket, live


notes = st.one_of(st.none(), st.lists(st.sampled_from(FRAGMENTS), max_size=5).map("".join))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(notes, min_size=50, max_size=200))
def test_note_rules_match_plain_statement(spark, batch):
    df = spark.createDataFrame([(i, 6, n) for i, n in enumerate(batch)], "i int, cmd int, note string")
    got = {r["i"]: (r["b"], r["l"]) for r in df.select(
        "i", R.entry_bucket().alias("b"), R.live_note_match().alias("l")).collect()}
    for i, n in enumerate(batch):
        assert got[i] == expected(n), n
