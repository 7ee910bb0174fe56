"""Tune Elo parameters and start ratings by replaying all logs multiple times."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formbook.functions.elo import DEFAULT_RULE, MARGIN_MODES, EloRule
from formbook.functions.results import has_result, row_count
from formbook.functions.sql import columns
from formbook.operators.elo_ledger import (
    Ledger,
    column_to_numpy,
    play_together,
    compute_win_probabilities,
)
from formbook.operators.elo_replay import (
    STEP_FIELDS,
    STEP_TERMS,
    partition_and_sort_steps,
    build_step_columns,
)
from formbook.operators.elo_segments import pack_segments, compute_segment_forecasts
from formbook.operators.match_log import MatchLog
from formbook.operators.ratings import RATING_INPUTS, rate
from formbook.sources.workspace import checkpoint

# Produces unit step terms, which every other rule either scales or ignores.
_UNIT_RULE = EloRule(k=1.0, home_advantage=1.0, margin="simple")
_LOGS_PER_BATCH = 4


def build_rule_grid(
    k_factors: Sequence[float] = (10, 20, 30, 40),
    home_advantages: Sequence[float] = (0, 50, 100),
    margin_modes: Sequence[str] = MARGIN_MODES,
) -> list[EloRule]:
    """Return an ``EloRule`` for every combination of the given parameters."""
    return [
        EloRule(*params) for params in product(k_factors, home_advantages, margin_modes)
    ]


def score_rules(log: MatchLog, rules: Sequence[EloRule]) -> DataFrame:
    """Rank rules by their Brier score over all logs, with the best at ``position`` 1."""
    if log.groups.any_long:
        short_logs, long_logs = map(log.with_rows, log.groups.separate(log.rows))
        errors_df = _score_in_one_pass(short_logs, rules).union(
            _score_in_segments(long_logs, rules)
        )
    else:
        errors_df = _score_in_one_pass(log, rules)
    totals_df = errors_df.groupBy("rule").agg(
        F.sum("n").alias("n"), F.sum("error").alias("error")
    )
    param_cols = ("elo_k", "elo_home_adv", "elo_mov")
    scores_df = (
        log.rows.sparkSession.range(1, numPartitions=1)
        .select(_explode_rules(rules))
        .join(totals_df, "rule", "left")
        .select(
            *param_cols,
            F.coalesce("n", F.lit(0)).alias("n"),
            F.try_divide("error", F.col("n") * 1e6).alias("brier"),
        )
    )
    # All rules score the same number of matches, so this is one partition with a row per rule.
    position = F.row_number().over(
        Window.partitionBy("n").orderBy("brier", *param_cols)
    )
    return scores_df.withColumn("position", position.cast("long"))


def _explode_rules(rules: Sequence[EloRule]) -> Column:
    struct_exprs = (
        f"struct({rule_id} AS rule, {float(rule.start)}d AS start, {_to_sql_literal(rule.k)} AS elo_k, "
        f"{_to_sql_literal(rule.home_advantage)} AS elo_home_adv, '{rule.margin}' AS elo_mov)"
        for rule_id, rule in enumerate(rules)
    )
    return F.expr(f"inline(array({', '.join(struct_exprs)}))")


def _to_sql_literal(value: float) -> str:
    return str(value) if isinstance(value, int) else f"{value}d"


def _score_in_one_pass(log: MatchLog, rules: Sequence[EloRule]) -> DataFrame:
    """Score all rules with one shuffle and sort, tracking team and opponent ratings per rule."""
    steps_df = log.rows.withColumns(build_step_columns(log, _UNIT_RULE)).withColumn(
        "_scored", has_result()
    )
    sorted_df = partition_and_sort_steps(
        steps_df, log.by, log.oldest_first(), partitions=log.groups.partitions
    )
    sorted_df = sorted_df.select(*STEP_FIELDS, "_scored")
    params = [(rule.k, rule.home_advantage, rule.start) for rule in rules]
    k, home_advantage, start = np.array(params, float).T
    uses_margin = np.array([rule.margin == "simple" for rule in rules])

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ledger = None
        n = 0
        squared_errors = np.zeros(len(k))
        for batch in batches:
            ledger = Ledger(batch, start, ledger)
            arrays = (
                column_to_numpy(batch, name)[:, None]
                for name in (*STEP_TERMS, "_scored")
            )
            won, venue, weight, damping, is_scored = arrays
            advantage = venue * home_advantage
            effective_k = np.where(uses_margin, weight, is_scored) * k
            terms = (won, advantage, effective_k, damping * uses_margin)
            team_ratings, opponent_ratings, _ = play_together(
                ledger.ratings, ledger.team, ledger.opponent, *terms
            )
            forecasts = compute_win_probabilities(
                team_ratings, opponent_ratings, advantage
            )
            squared_errors += (
                np.square(np.rint(forecasts * 1000) - won * 1000) * is_scored
            ).sum(axis=0)
            n += int(is_scored.sum())
        rule_ids = np.arange(len(k), dtype="int32")
        yield pa.record_batch(
            {"rule": rule_ids, "n": [n] * len(k), "error": squared_errors}
        )

    return sorted_df.mapInArrow(score_batches, "rule int, n long, error double")


def _score_in_segments(log: MatchLog, rules: Sequence[EloRule]) -> DataFrame:
    """Score very long logs by sorting and packing segments once, then replaying them per rule."""
    outcome_cols = {"_won": F.col("_value"), "_scored": has_result().cast("double")}
    step_cols = build_step_columns(log, _UNIT_RULE)
    sort_cols = log.oldest_first()
    steps_df = log.rows.withColumns(step_cols).withColumns(outcome_cols)
    steps_df = steps_df.select(
        *log.by, *log.order, "opponent", *step_cols, *outcome_cols
    )
    segments_df = log.groups.segmented(steps_df, sort_cols)
    start = _UNIT_RULE.start
    num_partitions = log.groups.segment_partitions
    packed_df = pack_segments(
        segments_df,
        log.by,
        sort_cols,
        start,
        extra=[*outcome_cols],
        partitions=num_partitions,
    )
    rule_exprs = {
        "opening": "array_repeat(start, size(opening))",
        "_advantage": "transform(_advantage, venue -> venue * elo_home_adv)",
        "_stake": "transform(if(elo_mov = 'simple', _stake, _scored), weight -> weight * elo_k)",
        "_damping": "if(elo_mov = 'simple', _damping, array_repeat(0d, size(_damping)))",
    }
    per_rule_df = packed_df.select("*", _explode_rules(rules)).withColumns(
        columns(rule_exprs)
    )
    return (
        compute_segment_forecasts(per_rule_df, [*log.by, "rule"])
        .selectExpr(
            "rule", "inline(arrays_zip(forecasts, _won, _scored)) AS (p, y, scored)"
        )
        .filter("scored = 1")
        .selectExpr("rule", "1 AS n", "pow(rint(p * 1000) - y * 1000, 2) AS error")
    )


def pooled_start_ratings(
    log: MatchLog, passes: int = 5, rule: EloRule = DEFAULT_RULE
) -> DataFrame:
    """Iteratively estimate a start rating for each named opponent to replace the shared default.

    After each pass over all logs, an opponent's ``pooled_rating`` is the mean of its final ratings
    in the logs where it appears, and becomes its start rating for the next pass. Teams are always
    reset to the rule's start rating.
    """
    input_cols = [name for name in RATING_INPUTS if log.has(name)]
    log = log.with_rows(log.rows.select(*log.by, *log.order, *input_cols)).stored()
    has_opponent = F.isnotnull("opponent")
    opponents_df = checkpoint(
        log.rows.filter(has_opponent).select(*log.by, "opponent").distinct()
    )

    pass_dfs, start_ratings_df = [], None
    for pass_no in range(1, passes + 1):
        pooled_df = checkpoint(
            rate(log, rule, keep=["opponent"], openings=start_ratings_df)
            .rows.filter(has_opponent)
            .groupBy(*log.by, "opponent")
            .agg(F.max_by("opp_elo_post", "seq").alias("rating"))
            .groupBy("opponent", F.lit(pass_no).alias("pass_no"))
            .agg(row_count("teams"), F.avg("rating").alias("pooled_rating"))
        )
        pass_dfs.append(pooled_df)
        start_ratings_df = opponents_df.join(pooled_df, "opponent").select(
            *log.by,
            F.col("opponent").alias("entity"),
            F.lit(False).alias("is_focal"),
            F.col("pooled_rating").alias("rating"),
            F.lit(0).alias("seq"),
        )
    return reduce(DataFrame.unionByName, pass_dfs)
