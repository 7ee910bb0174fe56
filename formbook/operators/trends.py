"""Rating trends: per-tournament changes, month-end ratings, peaks and drawdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formbook.functions.dates import truncate_to_month
from formbook.functions.elo import DEFAULT_RULE
from formbook.functions.parsing import FINAL_WORDS, SEMIFINAL_WORDS, is_one_of
from formbook.functions.results import expected_wins, games, is_win, row_count, wins
from formbook.operators.match_log import MatchLog
from formbook.operators.ordering import with_preceding_aggregates, with_rank
from formbook.operators.ratings import current_rating


def compute_tournament_finishes(rated_log: MatchLog) -> DataFrame:
    """Compute each team's finish and rating change per tournament.

    If a final was logged more than once, the last entry determines whether the team is champion.
    """
    final_seq = F.when(is_one_of("round", FINAL_WORDS), F.col("seq"))
    finish = (
        F.when(F.max_by(is_win(), final_seq), "champion")
        .when(F.count(final_seq) > 0, "finalist")
        .when(F.bool_or(is_one_of("round", SEMIFINAL_WORDS)), "semifinalist")
        .otherwise("group")
    )
    return (
        rated_log.rows.filter(F.col("tournament_no").isNotNull())
        .groupBy(*rated_log.by, "tournament_no")
        .agg(
            finish.alias("finish"),
            games(),
            wins(),
            expected_wins(),
            F.min_by("elo_pre", "seq").alias("rating_start"),
            F.sum(F.col("elo_post") - F.col("elo_pre")).alias("rating_change"),
        )
    )


def compute_peaks_and_drawdowns(
    rated_log: MatchLog, start: float = DEFAULT_RULE.start
) -> DataFrame:
    """Compute each team's highest rating, lowest rating and maximum drawdown.

    The rating history begins with ``start`` at position 0. Ties between peaks or drawdowns resolve
    to the earliest occurrence.
    """
    rating = F.col("elo_post")
    seq = F.col("seq")
    start_rating = F.lit(float(start))
    # Null out unchanged ratings, which only duplicate the previous value.
    ratings_df = rated_log.rows.select(
        *rated_log.by, seq, F.when(rating != F.col("elo_pre"), rating).alias("elo_post")
    )
    history_df = with_preceding_aggregates(
        ratings_df, rated_log.groups, [seq], maxima={"earlier_peak": rating}
    )
    drawdown = F.greatest("earlier_peak", start_rating) - rating
    peak = F.min(F.when(rating > start_rating, F.struct(-rating, seq)))
    trough = F.min(F.when(drawdown > 0, F.struct(-drawdown, seq)))
    return history_df.groupBy(*rated_log.by).agg(
        F.greatest(F.max(rating), start_rating).alias("peak_rating"),
        F.coalesce(peak["seq"], F.lit(0)).alias("peak_seq"),
        F.least(F.min(rating), start_rating).alias("low_rating"),
        F.greatest(F.max(drawdown), F.lit(0.0)).alias("deepest_slump"),
        trough["seq"].alias("slump_end_seq"),
    )


def compute_month_end_ratings(rated_log: MatchLog) -> DataFrame:
    """Compute each team's month-end rating and rank, from its first dated match to its last.

    Ratings are forward-filled for months without matches. The window runs over monthly aggregates,
    so its partition size is bounded by the number of months.
    """
    monthly_df = (
        rated_log.rows.filter(F.col("date").isNotNull())
        .groupBy(*rated_log.by, truncate_to_month("date").alias("played_in"))
        .agg(row_count("matches"), current_rating())
    )
    active_month = F.col("played_in")
    next_active_month = F.lead(active_month).over(
        Window.partitionBy(*rated_log.by).orderBy(active_month)
    )
    filled_df = (
        monthly_df.withColumn(
            "until", F.coalesce(F.add_months(next_active_month, -1), active_month)
        )
        .withColumn(
            "month",
            F.explode(F.sequence(active_month, "until", F.expr("interval 1 month"))),
        )
        .select(
            *rated_log.by,
            "month",
            F.when(F.col("month") == active_month, F.col("matches"))
            .otherwise(0)
            .alias("matches"),
            F.col("current_rating").alias("rating"),
        )
    )
    return with_rank(filled_df, "rating", by=["month"]).drop("share_below")
