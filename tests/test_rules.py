"""The note and group rules on made-up edge cases (the notes are invented for the test)."""

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from pnlbook.functions import rules as R

NOTES = [
    # note, bucket for a balance row, live-chart match
    ("IAC fee", "inactivity_fee", True),
    ("iac fee", "inactivity_fee", False),
    ("Credit IAC", "inactivity_fee", True),
    ("INT01", "interest", True),
    ("INT01 ", "interest", False),
    (" INT01", "interest", False),
    ("INT001", "interest", True),
    ("int02", "interest", False),
    ("Int01 interest", "interest", False),
    ("balance from bonus", "balance_from_bonus", True),
    ("x Balance From Bonus", "balance_from_bonus", False),
    ("balance fixed", "balance_fixed", True),
    ("balance fixed - negative balance", "balance_fixed", False),
    ("Balance Fixed", "balance_fixed", False),
    ("fee #12", "brokeree_fee", True),
    ("Fee #3", "brokeree_fee", False),
    ("fee #7 brokeree", "brokeree_fee", True),
    ("Deposit", "deposits", False),
    ("", "deposits", False),
    (None, "deposits", False),
    ("Dépôt virement", "deposits", False),
    ("İAC fee", "deposits", False),
    ("ｉａｃ", "deposits", False),
]


@pytest.mark.parametrize("note,bucket,live", NOTES)
def test_note_rules(spark, note, bucket, live):
    df = spark.createDataFrame([(6, note)], "cmd int, note string")
    r = df.select(R.entry_bucket().alias("b"), R.live_note_match().alias("l"),
                  R.nightly_note_match().alias("n")).first()
    assert (r["b"], r["l"], r["n"]) == (bucket, live, bucket != "deposits")


def test_credit_rows_are_bonus_and_nightly(spark):
    r = spark.createDataFrame([(7, None)], "cmd int, note string").select(
        R.entry_bucket().alias("b"), R.nightly_note_match().alias("n")).first()
    assert (r["b"], r["n"]) == ("bonus", True)


@pytest.mark.parametrize("group,currency,reportable,regulator", [
    ("SI_RETAIL_STD_EUR", "EUR", True, "SI"),
    ("SI_Test_USD", "USD", False, "SI"),
    ("cy_test_usd", "USD", False, "CY"),
    ("CY_contest_GBP", "GBP", False, "CY"),
    ("SI_ATTESTED_EUR", "EUR", False, "SI"),
    ("si_retail_eur", "EUR", True, "CY"),
    ("SIG_PARTNER_EUR", "EUR", True, "SI"),
    ("CY_LEGACY_NOCCY", None, False, "CY"),
    (None, None, False, "CY"),
])
def test_group_rules(spark, group, currency, reportable, regulator):
    r = spark.createDataFrame([(group, currency)], "g string, c string").select(
        R.is_reportable("g", "c").alias("rep"), R.regulator("g").alias("reg")).first()
    assert (r["rep"], r["reg"]) == (reportable, regulator)


def test_channel_rule(spark):
    got = [r["ch"] for r in spark.createDataFrame([(5,), (0,), (-1,), (None,)], "a bigint")
           .select(R.ib_vs_retail("a").alias("ch")).collect()]
    assert got == ["IB", "RETAIL", "RETAIL", "RETAIL"]


def test_utc_day(spark):
    got = spark.createDataFrame([(1709251199,), (1709251200,), (0,)], "t bigint").select(
        R.utc_day("t").alias("d")).collect()
    assert [str(r["d"]) for r in got] == ["2024-02-29", "2024-03-01", "1970-01-01"]


def test_converted_amounts_round_exactly(spark):
    cases = [("20.45", 4.3098), ("0.42", 1.12), ("-0.42", 1.12), ("-20.45", 4.3098), ("1.005", 1.0), ("98765432109.87", 162.52)]
    # Amounts next to a tie: the cent below and above half a cent of EUR, times the rate.
    pick = random.Random(2)
    for _ in range(3000):
        rate = pick.choice([1.0838, 0.8559, 162.52, 4.3098, 1.6602, 1.4651, 1.12, 0.8])
        tie = (Decimal(pick.randrange(10**7)) + Decimal("0.5")) / 100 * Decimal(str(rate))
        cent = tie.quantize(Decimal("0.01"))
        cases += [(str(sign * (cent + step)), rate) for sign in (1, -1) for step in (Decimal("-0.01"), 0, Decimal("0.01"))]
    rows = spark.createDataFrame([(Decimal(a), r) for a, r in cases], "amount decimal(18,4), rate double")
    got = rows.select(R.round_half_up(R.eur_decimal("amount", "rate"))).collect()
    assert (got[0][0], got[1][0]) == (4.74, 0.38)
    for (amount, rate), (value,) in zip(cases, got):
        assert value == float((Decimal(amount) / Decimal(str(rate))).quantize(Decimal("0.01"), ROUND_HALF_UP)), (amount, rate)
