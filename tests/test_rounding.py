"""Test rounding and binning against NumPy, Python built-ins and exact fractions."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from formbook.functions.probability import OUT_OF_RANGE_BIN, bin_index
from formbook.functions.rounding import (
    percent,
    round_binary,
    round_decimal,
    round_scaled,
)
from tests.samples import make_dataframe


def test_rounding_functions_match_reference_for_small_ratios(spark):
    ratios = [
        (numer, denom) for denom in range(1, 201) for numer in range(-denom, denom + 1)
    ]
    rounded_cols = [
        round_fn("top / bottom", 3)
        for round_fn in (round_scaled, round_binary, round_decimal)
    ]
    df = make_dataframe(spark, ratios, "top long, bottom long").repartition(1)
    for numer, denom, *rounded in df.select(
        "*", *rounded_cols, percent("top / bottom", 1)
    ).collect():
        assert rounded == [
            np.round(numer / denom, 3),
            round(numer / denom, 3),
            float(round(Fraction(numer, denom), 3)),
            float(round(Fraction(100 * numer, denom), 1)),
        ]


def test_three_decimal_forecasts_scale_to_exact_integers():
    assert all(number / 1000 * 1000 == number for number in range(1001))


def test_bins_include_their_upper_edge(spark):
    cases = [
        (number / 1000, bins) for number in range(-1, 1002) for bins in range(2, 51)
    ]
    df = make_dataframe(spark, cases, "p double, bins int").repartition(1)
    edges = {bins: np.linspace(0, 1, bins + 1) for bins in range(2, 51)}
    for p, bins, index in df.select(
        "*", bin_index(F.col("p"), F.col("bins"))
    ).collect():
        expected_index = max(np.searchsorted(edges[bins], p) - 1, 0)
        assert index == (expected_index if 0 <= p <= 1 else OUT_OF_RANGE_BIN)
