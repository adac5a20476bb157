"""What-if reports for alerting settings. Each evaluates all candidate values in one pass."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probewatch.functions.columns import exceeds, explode_distinct_pair
from probewatch.functions.moments import merge_moments, aggregate_moments
from probewatch.functions.severity import SEVERITIES, is_critical
from probewatch.functions.times import HOUR, add_seconds, floor_time, seconds_between
from probewatch.models.forest import Forest, with_scores
from probewatch.operators.cooldown import COOLDOWN_SECONDS, apply_cooldown
from probewatch.operators.quantiles import global_quantiles
from probewatch.operators.scoring import (
    DEFAULT_DETECTION_RULES,
    WINDOW_KEYS,
    DetectionRules,
    filter_usable_readings,
    explode_window_starts,
    with_severity,
)
from probewatch.operators.skew import join_summary, apply_within_groups
from probewatch.sources.scratch import stage

_MERGE_GROUPS = 32
# In seconds. A safe cap: all windows are epoch-aligned and no timestamp is this far from the epoch.
_MAX_PERIOD = 2**62


def sweep_thresholds(scored: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Return the alert count, alert share and distinct sensor count per ``|z|`` threshold."""
    thresholds_by_column = {
        f"above_{i}": threshold for i, threshold in enumerate(thresholds)
    }
    per_sensor = scored.groupBy("sensor_id").agg(
        F.count("*").alias("scores"),
        *(
            F.count_if(exceeds(F.abs("z_score"), t)).alias(name)
            for name, t in thresholds_by_column.items()
        ),
    )
    return _aggregate_and_unpivot(
        per_sensor,
        (
            {
                "threshold": F.lit(float(threshold)),
                "alert_count": _sum_or_zero(name),
                "sensor_count": F.count_if(F.col(name) > 0),
                "alert_share": F.sum(name) / F.sum("scores"),
            }
            for name, threshold in thresholds_by_column.items()
        ),
    )


def sweep_window_sizes(
    readings: DataFrame,
    sizes: Sequence[int],
    rules: DetectionRules = DEFAULT_DETECTION_RULES,
) -> DataFrame:
    """Count scores and distinct sensors by window size (in seconds) and severity.

    Moments are pre-aggregated at the GCD of the sizes, then rolled up within LCM-sized periods,
    which no window crosses. The statistics are collected into one map per sensor and span of the
    largest size, so each reading needs only one join to look up its windows of every size.
    """
    size, sizes = F.col("window_seconds"), sorted(set(sizes))
    exploded_sizes = F.explode(F.lit(sizes))
    window_key = F.unix_seconds("window_start") * (sizes[-1] + 1) + size
    boundary_spans = [
        floor_time(add_seconds("window_start", offset), sizes[-1])
        for offset in (0, size)
    ]
    usable = filter_usable_readings(readings, rules.measure)
    map_entries = F.collect_list(F.struct(window_key, F.struct("mean", "stddev")))
    epoch_seconds = F.unix_seconds("event_time")
    keys = ["sensor_id", "period"]
    period = epoch_seconds - F.pmod(epoch_seconds, min(math.lcm(*sizes), _MAX_PERIOD))

    def compute_window_stats(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*keys, floor_time("event_time", math.gcd(*sizes)).alias("part"))
            .agg(*aggregate_moments(rules.measure))
            .withColumn("window_seconds", exploded_sizes)
            .groupBy(*keys, size, floor_time("part", size).alias("window_start"))
            .agg(*merge_moments())
        )

    stats_by_span = (
        apply_within_groups(
            usable.withColumn("period", period), keys, compute_window_stats
        )
        .withColumn("span", explode_distinct_pair(*boundary_spans))
        .groupBy("sensor_id", "span")
        .agg(F.map_from_entries(map_entries).alias("windows"))
    )
    own_window_start = floor_time("event_time", size)
    window_start = (
        explode_window_starts("event_time", size)
        if rules.score_boundary_twice
        else own_window_start
    )
    readings_with_span = usable.withColumn("span", floor_time("event_time", sizes[-1]))
    readings_with_stats = (
        join_summary(readings_with_span, stats_by_span, ["sensor_id", "span"], "inner")
        .withColumn("window_seconds", exploded_sizes)
        .withColumn("window_start", window_start)
        .select(
            "sensor_id",
            size,
            rules.measure,
            F.inline(F.array(F.col("windows")[window_key])),
        )
        .filter(F.col("mean").isNotNull())
    )
    return (
        with_severity(readings_with_stats, rules)
        .groupBy("window_seconds", "severity")
        .agg(
            F.count("*").alias("score_count"),
            F.count_distinct("sensor_id").alias("sensor_count"),
        )
    )


def sweep_lateness(
    readings: DataFrame,
    lateness_limits: Sequence[int],
    rules: DetectionRules = DEFAULT_DETECTION_RULES,
) -> DataFrame:
    """Count dropped readings and affected windows for each allowed lateness (in seconds)."""
    limits_by_column = {
        f"late_{i}": seconds for i, seconds in enumerate(lateness_limits)
    }
    delay = seconds_between(rules.window_end(), "arrived_at")
    windowed = filter_usable_readings(readings, rules.measure).select(
        "*", rules.own_window()
    )
    per_window = windowed.groupBy(*WINDOW_KEYS).agg(
        F.count("*").alias("readings"),
        *(
            F.count_if(delay >= seconds).alias(name)
            for name, seconds in limits_by_column.items()
        ),
    )
    return _aggregate_and_unpivot(
        per_window,
        (
            {
                "allowed_seconds": F.lit(seconds),
                "late_readings": _sum_or_zero(name),
                "late_share": F.sum(name) / F.sum("readings"),
                "affected_windows": F.count_if(F.col(name) > 0),
                "lost_windows": F.count_if(F.col(name) == F.col("readings")),
            }
            for name, seconds in limits_by_column.items()
        ),
    )


def sweep_contamination(
    stored_alerts: DataFrame,
    candidates: DataFrame,
    model: Forest,
    rates: Sequence[float],
) -> DataFrame:
    """Per contamination rate, fit a cutoff on ``stored_alerts`` and count candidates above it."""
    scores = stage(with_scores(stored_alerts, model).select("anomaly_score"))
    cutoffs = global_quantiles(scores, "anomaly_score", [1 - rate for rate in rates])

    def build_metrics(rate: float, cutoff: float | None) -> dict[str, Column]:
        cutoff_col = F.lit(cutoff).cast("double")
        exceeds_cutoff = exceeds("anomaly_score", cutoff_col)
        return {
            "contamination": F.lit(rate),
            "cutoff": cutoff_col,
            "passed_alerts": F.count_if(exceeds_cutoff),
            "passed_critical": F.count_if(exceeds_cutoff & is_critical()),
        }

    metric_sets = map(build_metrics, rates, cutoffs or [None] * len(rates))
    return _aggregate_and_unpivot(with_scores(candidates, model), metric_sets)


def propose_bounds(
    scored: DataFrame, quantiles: Sequence[float], accuracy: int = 20_000
) -> DataFrame:
    """Estimate each severity's ``z_bound`` as a ``|z|`` quantile, with rank error 3n / accuracy.

    Per-task sketches are merged in a small number of groups. Each group emits a grid of quantiles,
    so the final step processes a fixed number of weighted points.
    """
    num_points = accuracy // 2
    probabilities = " ".join(str(i / num_points) for i in range(1, num_points + 1))
    grid = F.split(F.lit(probabilities), " ").cast("array<double>")
    approx_quantiles = F.percentile_approx(F.abs("z_score"), grid, accuracy)
    running_window = Window.orderBy("z")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cdf = (
        scored.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(F.count("*").alias("n"), approx_quantiles.alias("z"))
        .select("n", F.explode("z").alias("z"))
        .withColumn(
            "share", F.sum("n").over(running_window) / F.sum("n").over(full_window)
        )
    )
    return _aggregate_and_unpivot(
        cdf,
        (
            {
                "severity": F.lit(severity),
                "target_quantile": F.lit(quantile),
                "reading_count": F.call_function(
                    "div", _sum_or_zero("n"), F.lit(num_points)
                ),
                "z_bound": F.min(F.when(F.col("share") >= quantile, F.col("z"))),
            }
            for severity, quantile in zip(SEVERITIES, quantiles, strict=True)
        ),
    )


def sweep_cooldowns(alerts: DataFrame, cooldowns: Sequence[int]) -> DataFrame:
    """Count sent and throttled alerts by cooldown (in seconds) and severity, using arrival time."""
    arrivals = _aggregate_arrivals(alerts)
    totals = (
        arrivals.groupBy("severity")
        .agg(F.sum("alerts").alias("alerts"))
        .withColumn("cooldown_seconds", F.explode(F.lit(sorted(set(cooldowns)))))
    )
    keys = ["cooldown_seconds", "severity"]
    sent = _apply_each_cooldown(arrivals, cooldowns).groupBy(*keys).count()
    sent_count = F.coalesce("count", F.lit(0))
    return totals.join(sent, keys, "left").select(
        *keys,
        sent_count.alias("sent_count"),
        (F.col("alerts") - sent_count).alias("throttled_count"),
    )


def fit_cooldowns(
    alerts: DataFrame, hourly_budget: int = 10, min_cooldown: int = COOLDOWN_SECONDS
) -> DataFrame:
    """Find each sensor's cooldown by doubling ``min_cooldown`` until every UTC hour is in budget.

    At most one alert per severity is sent in any cooldown period. This bounds the number of
    doublings up front, so all candidates are evaluated in one pass instead of iteratively.
    """
    if hourly_budget < len(SEVERITIES) or min_cooldown <= 0:
        raise ValueError(
            "The cooldown must be positive, and the budget allow a full escalation"
        )
    cooldowns = [min_cooldown]
    while len(SEVERITIES) * math.ceil(HOUR / cooldowns[-1]) > hourly_budget:
        cooldowns.append(2 * cooldowns[-1])

    arrivals = _aggregate_arrivals(alerts)
    fitted = (
        _apply_each_cooldown(arrivals, cooldowns)
        .groupBy("sensor_id", "cooldown_seconds", floor_time("arrived_at", HOUR))
        .count()
        .groupBy("sensor_id", "cooldown_seconds")
        .agg(F.sum("count").alias("sent_count"), F.max("count").alias("peak_hour_sent"))
        .filter(F.col("peak_hour_sent") <= hourly_budget)
        .groupBy("sensor_id")
        .agg(
            F.min(F.struct("cooldown_seconds", "sent_count", "peak_hour_sent")).alias(
                "fit"
            )
        )
    )
    totals = arrivals.groupBy("sensor_id").agg(F.sum("alerts").alias("alert_count"))
    return fitted.join(totals, "sensor_id").select(
        "sensor_id",
        "fit.cooldown_seconds",
        "alert_count",
        "fit.sent_count",
        "fit.peak_hour_sent",
    )


def _aggregate_arrivals(alerts: DataFrame) -> DataFrame:
    """Return the lowest message ID and the alert count per sensor, arrival time and severity."""
    grouped = alerts.groupBy("sensor_id", "arrived_at", "severity")
    return stage(
        grouped.agg(
            F.min("message_id").alias("message_id"), F.count("*").alias("alerts")
        )
    )


def _apply_each_cooldown(arrivals: DataFrame, cooldowns: Sequence[int]) -> DataFrame:
    exploded = arrivals.drop("alerts").withColumn(
        "cooldown_seconds", F.explode(F.lit(list(cooldowns)))
    )
    return apply_cooldown(
        exploded,
        "arrived_at",
        cooldown_seconds=F.col("cooldown_seconds"),
        at_most=arrivals.count(),
    )


def _aggregate_and_unpivot(
    df: DataFrame, metric_sets: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Compute all metrics in one aggregation and return one row per set, even for empty input."""
    structs = [
        F.struct(*(value.alias(name) for name, value in m.items())) for m in metric_sets
    ]
    return df.agg(F.array(*structs).alias("reports")).select(F.inline("reports"))


def _sum_or_zero(name: str) -> Column:
    return F.coalesce(F.sum(name), F.lit(0))
