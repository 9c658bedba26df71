"""Tests for vintage curves against hand-calculated results."""

import pytest

from bureaumill.analytics.vintages import compute_vintage_curves
from tests.builders import make_deliveries_df, delivery, header, record


def seen(account: str, month: int, rate: str) -> str:
    values = {
        5: "I",
        47: "123AB45678",
        58: f"{month:02}/2020",
        66: "01/2020",
        97: f"R{rate}",
    }
    return record("TC", {**values, 120: account}, 3)


def test_accounts_are_at_risk_only_during_observation_window(spark):
    histories = {
        "early bad": [(1, "1"), (3, "3"), (9, "1")],
        "leaves": [(1, "1"), (4, "2")],
        "joins": [(3, "1"), (6, "9")],
        "stays": [(2, "0"), (6, "1"), (13, "9"), (7, "X")],
        "bad at once": [(2, "5"), (8, "5")],
        "": [(1, "1"), (5, "9")],
    }
    rows = [
        delivery(f"{account} {month}", header() + seen(account, month, rate))
        for account, history in histories.items()
        for month, rate in history
    ]
    assert sorted(
        compute_vintage_curves(make_deliveries_df(spark, rows * 2)).collect()
    ) == [
        (2020, 2, 3, 1, 0, pytest.approx(1 / 3)),
        (2020, 3, 3, 0, 1, pytest.approx(1 / 3)),
        (2020, 5, 2, 1, 1, pytest.approx(2 / 3)),
    ]
