"""Model expected goals from shots, venue and phase, and compare them with each team's goals."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.functions.elo import venue_sign
from formbook.functions.results import row_count
from formbook.models.newton import fit_grouped_glm, poisson
from formbook.sources.artifacts import new_run
from formbook.sources.workspace import checkpoint_table

PLAUSIBLE_SHOTS = (1, 99)


def _regression_terms() -> dict[str, Column]:
    return {
        "intercept": F.lit(1.0),
        "log_shots": F.log("shots_for"),
        "venue": venue_sign(F.col("home_or_away")),
        "knockout": (F.col("phase") == "Knockout").cast("double"),
    }


def filter_usable_matches(matches: DataFrame) -> DataFrame:
    """Keep matches with a plausible shot count and no more goals than shots."""
    shots = F.col("shots_for")
    usable_matches = matches.filter(
        shots.between(*PLAUSIBLE_SHOTS) & F.col("goals_for").between(0, shots)
    )
    return usable_matches.select(
        "team_id", "goals_for", "shots_for", "home_or_away", "phase"
    )


def fit_goal_model(usable_matches: DataFrame) -> dict[str, float]:
    """Fit a Poisson regression of goals with a unit ridge penalty and return its coefficients.

    The fit needs only totals grouped by shot count, venue and phase: at most 99 x 3 x 2 rows.
    """
    terms = _regression_terms()
    group_totals = (
        usable_matches.groupBy("shots_for", "home_or_away", "phase")
        .agg(row_count("matches"), F.sum("goals_for").alias("goals"))
        .select("matches", "goals", *terms.values())
    )
    data = np.array(sorted(group_totals.collect()), float).reshape(
        -1, len(group_totals.columns)
    )
    coefficients = fit_grouped_glm(
        poisson, data[:, 2:], data[:, 0], data[:, 1], np.zeros(len(terms))
    )
    return dict(zip(terms, coefficients.tolist()))


def finishing(usable_matches: DataFrame, coefficients: dict[str, float]) -> DataFrame:
    """Return each team's actual goals, expected goals and the ratio of actual to expected."""
    expected_goals = F.exp(
        sum(term * coefficients[name] for name, term in _regression_terms().items())
    )
    return (
        usable_matches.groupBy("team_id")
        .agg(
            row_count("matches"),
            F.sum("goals_for").alias("goals"),
            F.sum(expected_goals).alias("expected_goals"),
        )
        .withColumn("finishing", F.col("goals") / F.col("expected_goals"))
    )


def rate_finishing(matches: DataFrame, folder: str) -> DataFrame:
    """Fit the model, save it as ``goal_model.parquet`` and return every team's ``finishing``."""
    usable_matches = checkpoint_table(filter_usable_matches(matches))
    coefficients = fit_goal_model(usable_matches)
    with new_run(matches.sparkSession, folder) as output:
        output.write_records(matches.sparkSession, "goal_model", [coefficients])
    return finishing(usable_matches, coefficients)
