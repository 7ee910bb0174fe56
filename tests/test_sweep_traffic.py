"""Test which columns pooled rating iterations broadcast through the driver."""

from __future__ import annotations

import re

from formbook.models.pooled_ratings import fit_bradley_terry_ratings
from formbook.sources.workspace import IterationCheckpointer
from tests.samples import entry, make_match_log, values


def test_iterations_do_not_broadcast_names_or_histories(spark, monkeypatch, capsys):
    original_store = IterationCheckpointer.store

    def explain_and_store(self, df):
        df.explain("formatted")
        return original_store(self, df)

    monkeypatch.setattr(IterationCheckpointer, "store", explain_and_store)
    # Simulate free text pasted into the opponent name field.
    long_name = "bring water " * 500
    balanced_entries = [
        entry(0, opponent=long_name, home_or_away=None, win_or_loss=result)
        for result in "WL"
    ]
    ratings = values(fit_bradley_terry_ratings(make_match_log(spark, balanced_entries)))
    assert ratings == [("opponent", long_name, 2, 1500.0), ("team", "1", 2, 1500.0)]
    broadcasts = re.findall(r"\) BroadcastExchange\n.*\n.*", capsys.readouterr().out)
    assert broadcasts and not any(
        re.search("string|before", broadcast) for broadcast in broadcasts
    )
