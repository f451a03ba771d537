"""Late-rate anomaly detection: daily control charts, cross-lane incidents and regime changes."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.domain import LANE_KEYS
from lanewise.functions import measures as m
from lanewise.functions import shipments
from lanewise.functions.arithmetic import ratio
from lanewise.operators.changepoints import (
    ShiftCriteria,
    detect_rate_shifts,
    with_dispersion,
)
from lanewise.operators.components import connected_components
from lanewise.operators.ordered import with_row_number
from lanewise.operators.periods import lookback_window, consecutive_run_id
from lanewise.sources.scratch import keeps_only_result, materialize
from lanewise.sources.warehouse import read_orders

# Counts more than this many standard deviations above their expected value are significant.
CONTROL_LIMIT_SIGMAS = 3
REGIME_CHANGE_CRITERIA = ShiftCriteria(min_days=120, min_shift=0.03, min_evidence=20.0)


def _aggregate_daily_deliveries(
    fact: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    return (
        fact.where(shipments.is_delivered())
        .groupBy(*group_cols, "order_date")
        .agg(*m.build_measure_columns(m.delivered_orders, m.late_orders))
    )


def late_order_control_chart(fact: DataFrame, baseline_days: int = 28) -> DataFrame:
    """Compare each carrier's daily late orders with a control limit from a trailing baseline."""
    baseline_window = lookback_window(["carrier_id"], "order_date", baseline_days, 1)
    daily = _aggregate_daily_deliveries(fact, ["carrier_id"])
    with_baseline = daily.withColumns(
        {
            "base_orders": F.sum("delivered_orders")
            .over(baseline_window)
            .cast("decimal(18,0)"),
            "base_late": F.sum("late_orders")
            .over(baseline_window)
            .cast("decimal(18,0)"),
        }
    )
    orders = F.col("delivered_orders")
    late = F.col("late_orders")
    base_orders = F.col("base_orders")
    base_late = F.col("base_late")
    rate = ratio(base_late, base_orders)
    upper_limit = orders * rate + CONTROL_LIMIT_SIGMAS * F.sqrt(
        orders * rate * (1 - rate)
    )

    # Scale and square the test into integer arithmetic, so a count equal to the limit never alarms.
    excess = late * base_orders - orders * base_late
    threshold = CONTROL_LIMIT_SIGMAS**2 * orders * base_late * (base_orders - base_late)
    exceeds_limit = F.coalesce(F.try_multiply(excess, excess) > threshold, F.lit(True))
    return with_baseline.select(
        *daily.columns,
        rate.alias("baseline_rate"),
        upper_limit.alias("upper_limit"),
        ((excess > 0).eqNullSafe(True) & exceeds_limit).alias("alarm"),
    )


@keeps_only_result
def delay_incident_clusters(fact: DataFrame) -> DataFrame:
    """Cluster flagged lane-days into incidents, numbered in order of start date.

    A lane-day is flagged if at least two, and more than half, of its deliveries were late. Two
    flagged lane-days are linked if they are at most a day apart and share a carrier or a region.

    To avoid a pairwise self-join, each lane-day is an edge between its carrier's run of
    consecutive flagged days and its region's run. Incidents are the connected components.
    """
    late = F.col("late_orders")
    lane_day_keys = ["order_date", "carrier_id", "dest_region"]
    flagged_days = materialize(
        _aggregate_daily_deliveries(fact.dropna(subset=LANE_KEYS), LANE_KEYS)
        .where((late >= 2) & (late * 2 > F.col("delivered_orders")))
        .select(*lane_day_keys, "late_orders")
    )

    def assign_run_ids(key: str) -> DataFrame:
        """Identify each carrier or region run by the key of its first lane-day."""
        return (
            flagged_days.groupBy(key, "order_date")
            .agg(F.min(F.struct(*lane_day_keys)).alias("first"))
            .withColumn("run", consecutive_run_id([key], F.unix_date("order_date")))
            .withColumn(
                f"{key}_run", F.min("first").over(Window.partitionBy(key, "run"))
            )
            .drop("first", "run")
        )

    edges = materialize(
        flagged_days.join(
            assign_run_ids("carrier_id"), ["carrier_id", "order_date"]
        ).join(assign_run_ids("dest_region"), ["dest_region", "order_date"])
    )
    components = connected_components(edges.select("carrier_id_run", "dest_region_run"))
    labelled = edges.join(
        components, F.col("carrier_id_run") == F.col("node"), "left"
    ).select(*flagged_days.columns, F.coalesce("root", "carrier_id_run").alias("start"))
    incident_sizes = materialize(
        labelled.groupBy("start").agg(F.count("*").alias("incident_cells"))
    )
    incidents = with_row_number(incident_sizes, [], ["start"], "incident_no")
    return labelled.join(incidents, "start").select(
        *flagged_days.columns, "incident_no", "incident_cells"
    )


def detect_lane_regime_changes(
    fact: DataFrame, criteria: ShiftCriteria = REGIME_CHANGE_CRITERIA
) -> DataFrame:
    """Detect change points in each lane's late rate, with the rates before and after.

    Anomalous weeks (seasonal peaks, storms, outages) are excluded first: those in which the late
    rate of the network, region, carrier or lane spiked above its centered rolling median. The
    median tracks a sustained level shift, so the weeks after a real change are retained.
    Delivery counts and rates in the result cover only the retained weeks.
    """
    daily = _aggregate_daily_deliveries(fact.dropna(subset=LANE_KEYS), LANE_KEYS).toDF(
        *LANE_KEYS, "day", "trials", "events"
    )
    lane_days = materialize(
        with_dispersion(daily, LANE_KEYS).withColumn("week", F.trunc("day", "week"))
    )
    anomalous_weeks = materialize(_find_anomalous_weeks(lane_days, criteria))
    normal_days = lane_days
    for scope in _build_scope_columns():
        normal_days = normal_days.withColumn("scope", scope).join(
            anomalous_weeks, ["scope", "week"], "left_anti"
        )

    rate_increased = F.col("rate_after") > F.col("rate_before")
    return detect_rate_shifts(
        normal_days.drop("scope", "week"), LANE_KEYS, criteria
    ).select(
        *LANE_KEYS,
        "change_date",
        "earliest_date",
        "latest_date",
        F.when(rate_increased, "worse").otherwise("better").alias("direction"),
        F.col("rate_before").alias("late_rate_before"),
        F.col("rate_after").alias("late_rate_after"),
        F.col("trials_before").alias("deliveries_before"),
        F.col("trials_after").alias("deliveries_after"),
        "evidence",
    )


def _build_scope_columns() -> list[Column]:
    """Build the network, region, carrier and lane grouping keys; a null field means all values."""
    key_options = [
        (F.lit(None).cast("string").alias(name), F.col(name)) for name in LANE_KEYS
    ]
    return [F.struct(*scope) for scope in product(*key_options)]


def _find_anomalous_weeks(lane_days: DataFrame, criteria: ShiftCriteria) -> DataFrame:
    trials = F.col("trials")
    events = F.col("events")
    dispersion = F.col("dispersion")
    weekly = (
        lane_days.withColumn("scope", F.explode(F.array(*_build_scope_columns())))
        .groupBy("scope", "week")
        .agg(
            F.sum(trials).alias("trials"),
            F.sum(events).alias("events"),
            (F.sum(trials * dispersion) / F.sum(trials)).alias("dispersion"),
        )
    )
    centered_window = lookback_window(
        ["scope"], "week", criteria.min_days, -criteria.min_days
    )
    median_rate = F.col("usual_rate")
    # The last term is a variance floor: without it, a zero median makes every delay anomalous.
    noise_limit = CONTROL_LIMIT_SIGMAS * F.sqrt(
        dispersion * (trials * median_rate * (1 - median_rate) + dispersion)
    )
    return (
        weekly.withColumn(
            "usual_rate", F.percentile(events / trials, 0.5).over(centered_window)
        )
        .where(
            events - trials * median_rate
            > F.greatest(noise_limit, trials * criteria.min_shift)
        )
        .select("scope", "week")
    )


def run_late_order_control_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a carrier's late orders exceed its trailing four-week control limit."""
    return late_order_control_chart(read_orders(spark, data_dir))


def run_delay_incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster lane-days with high late rates into incidents spanning days, carriers and regions."""
    return delay_incident_clusters(read_orders(spark, data_dir))


def run_lane_regime_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the dates of sustained shifts in each lane's late rate."""
    return detect_lane_regime_changes(read_orders(spark, data_dir))
