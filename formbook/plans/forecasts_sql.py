"""DuckDB reference queries for the ``formbook.plans.forecasts`` results expressible in SQL."""

from formbook.plans.inputs_sql import RATED, ROUNDED_BRIER, round_fraction, with_league

NAMED_FORECASTS = (
    "SELECT * REPLACE (coalesce(forecaster, 'Unknown') AS forecaster) FROM forecasts"
)
BINARY_FORECASTS = (
    f"SELECT * FROM ({NAMED_FORECASTS}) WHERE p BETWEEN 0 AND 1 AND y IN (0, 1)"
)
_BIN_INDEX = "len(list_filter(range(1, 10), lambda i: p > i * 0.1::DOUBLE))"

# Ten calibration bins for each team with a forecast. Totals are stored as integers.
TEAM_BINS = f"""
WITH scored AS MATERIALIZED (
    SELECT *, greatest((p_milli + 99) // 100 - 1, 0) AS bin_idx
    FROM ({RATED}) WHERE result IS NOT NULL)
SELECT team_id, bin_idx::INT AS bin_idx, count(won) AS n, sum(p_milli) AS expected,
    1000 * sum(won) AS actual, brier
FROM (
    SELECT team_id, unnest(range(10)) AS bin_idx, {ROUNDED_BRIER} AS brier
    FROM scored GROUP BY team_id) LEFT JOIN scored USING (team_id, bin_idx)
GROUP BY team_id, bin_idx, brier
"""

TEAM_CALIBRATION = f"""
SELECT team_id, bin_idx, n, expected / (1000 * n) AS mean_p, actual / (1000 * n) AS emp_rate,
    (actual - expected) / (1000 * n) AS gap, brier
FROM ({TEAM_BINS})
"""

# Bin edges are scaled by 10,000 so that interpolated edges are integers.
TEAM_RELIABILITY_QUANTILE = f"""
WITH scored AS MATERIALIZED (SELECT * FROM ({RATED}) WHERE result IS NOT NULL),
cuts AS (
    SELECT team_id, list_sort(list_distinct(list_transform(range(11), lambda i:
        10 * v[m * i // 10 + 1]
        + m * i % 10 * (v[(m * i + 9) // 10 + 1] - v[m * i // 10 + 1])))) AS edges
    FROM (
        SELECT team_id, list(p_milli ORDER BY p_milli) AS v, count(*) - 1 AS m
        FROM scored GROUP BY team_id))
SELECT team_id, bin_idx, edges[bin_idx + 1] / 1e4 AS bin_lo,
    coalesce(edges[bin_idx + 2], edges[1]) / 1e4 AS bin_hi, count(*) AS n,
    {round_fraction("sum(p_milli)", "1000 * count(*)", 3)} AS p_mean,
    {round_fraction("sum(won)", "count(*)", 3)} AS win_rate
FROM (
    SELECT *, greatest(len(list_filter(edges, lambda e: e < 10 * p_milli)) - 1, 0)::INT AS bin_idx
    FROM scored JOIN cuts USING (team_id))
GROUP BY team_id, bin_idx, edges
"""

CALIBRATION_DRIFT = f"""
SELECT league, month, count(*) AS n, avg(p_win_pre) AS mean_p, avg(won) AS emp_rate,
    avg(error) / 1e6 AS brier,
    sum(sum(error)) OVER prior / sum(count(*)) OVER prior / 1e6 AS prior_brier,
    sum(sum(error)) OVER so_far / sum(count(*)) OVER so_far / 1e6 AS brier_to_date
FROM (SELECT *, date_trunc('month', date)::DATE AS month FROM ({with_league(RATED)}))
WHERE month IS NOT NULL AND result IS NOT NULL GROUP BY league, month
WINDOW so_far AS (PARTITION BY league ORDER BY month),
    prior AS (so_far RANGE BETWEEN INTERVAL 3 MONTHS PRECEDING AND INTERVAL 1 MONTH PRECEDING)
"""

FORECAST_BRIER = f"""
SELECT forecaster, count(error) AS n, count(*) - n AS skipped, avg(error) AS brier
FROM (
    SELECT *, CASE WHEN isfinite(p) AND isfinite(y) THEN (p - y) ** 2 END AS error
    FROM ({NAMED_FORECASTS}))
GROUP BY forecaster
"""

FORECAST_RELIABILITY = f"""
WITH binned AS (
    SELECT *, CASE WHEN p BETWEEN 0 AND 1 THEN {_BIN_INDEX} ELSE -1 END AS b
    FROM ({NAMED_FORECASTS}) WHERE isfinite(p) AND isfinite(y))
SELECT forecaster, b::INT AS bin_idx,
    CASE WHEN b >= 0 THEN printf('%s%.1f, %.1f]', if(b = 0, '[', '('), b / 10, (b + 1) / 10) END
        AS bin,
    CASE WHEN b >= 0 THEN b * 0.1::DOUBLE END AS bin_lo,
    CASE WHEN b >= 0 THEN (b + 1) * 0.1::DOUBLE END AS bin_hi,
    count(p) AS n, avg(p) AS mean_p, avg(y) AS emp_rate, avg(y) - avg(p) AS gap
FROM (SELECT forecaster, unnest(range(10)) AS b FROM binned GROUP BY forecaster)
    FULL JOIN binned USING (forecaster, b)
GROUP BY forecaster, b
"""

BRIER_DECOMPOSITION = f"""
SELECT forecaster, count(*) AS n, avg(y) AS base_rate, avg((p - y) ** 2) AS brier,
    avg((bin_p - bin_y) ** 2) AS reliability, avg((bin_y - all_y) ** 2) AS resolution,
    base_rate * (1 - base_rate) AS uncertainty, 1 - brier / nullif(uncertainty, 0) AS skill
FROM (
    SELECT *, avg(p) OVER bin AS bin_p, avg(y) OVER bin AS bin_y,
        avg(y) OVER (PARTITION BY forecaster) AS all_y
    FROM (SELECT *, {_BIN_INDEX} AS b FROM ({BINARY_FORECASTS}))
    WINDOW bin AS (PARTITION BY forecaster, b))
GROUP BY forecaster
"""

# Compute ROC AUC from the rank sum of wins (Mann-Whitney U), averaging tied ranks.
FORECAST_DISCRIMINATION = f"""
SELECT forecaster, sum(y)::BIGINT AS wins, count(*) - wins AS losses,
    (sum(y * mid_rank) - wins * (wins + 1) / 2) / nullif(wins * losses, 0) AS auc,
    avg(-ln(CASE WHEN y = 1 THEN q ELSE 1 - q END)) AS log_loss
FROM (
    SELECT *, least(greatest(p, 0.001), 0.999) AS q,
        rank() OVER (PARTITION BY forecaster ORDER BY p)
            + (count(*) OVER (PARTITION BY forecaster, p) - 1) / 2 AS mid_rank
    FROM ({BINARY_FORECASTS}))
GROUP BY forecaster
"""

FORECAST_SKILL_VS_RATING = f"""
SELECT forecaster, count(*) AS matches, avg((p - won) ** 2) AS brier,
    avg(error) / 1e6 AS rating_brier, brier / nullif(rating_brier, 0) AS brier_ratio
FROM (
    SELECT * FROM ({NAMED_FORECASTS}) JOIN ({RATED}) USING (match_id)
    WHERE result IS NOT NULL AND p BETWEEN 0 AND 1 AND issued_at < logged_at
    QUALIFY row_number() OVER (PARTITION BY forecaster, match_id
        ORDER BY issued_at DESC, forecast_id DESC, seq) = 1)
GROUP BY forecaster
"""
