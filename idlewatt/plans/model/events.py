"""Collapse valid daily reports into outage events.

An event is a maximal run of consecutive days on which one unit was reported out of service.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    datediff,
    element_at,
    explode,
    get,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from idlewatt.functions.dates import days_to_hours, date_key
from idlewatt.functions.labels import build_event_columns
from idlewatt.functions.text import quoted
from idlewatt.operators import day_runs
from idlewatt.operators.joins import lookup_join
from idlewatt.operators.numbering import (
    make_ids_consecutive,
    add_row_numbers,
    add_monotonic_id,
)
from idlewatt.operators.partitions import aggregate_by_day, plan_shuffle
from idlewatt.operators.rows import replicate_rows
from idlewatt.plans.model.dimensions import latest_name
from idlewatt.schemas import UNIT_KEY
from idlewatt.session import materialize


def build_unit_intervals(reports: DataFrame) -> DataFrame:
    """Return one row per event with its unit key, ``start_day`` and exclusive ``end_day``."""
    return day_runs.collapse_days_to_intervals(reports, UNIT_KEY, "period")


def build_unit_events(reports: DataFrame) -> DataFrame:
    """Return one row per event, identified by natural keys rather than surrogate keys."""
    return build_unit_intervals(reports).select(*UNIT_KEY, *build_event_columns())


def _blocks_to_keyed_intervals(blocks: DataFrame, unit_agg: Column) -> DataFrame:
    """Convert packed days, with one row per unit and block, to intervals with surrogate keys.

    ``blocks`` must be range-partitioned by unit, which orders units and their events globally
    without a join. The result of ``unit_agg`` is stored in ``unit_facts`` on each unit's first event.
    """
    units = (
        blocks.groupBy(*UNIT_KEY)
        .agg(
            unit_agg.alias("unit_facts"),
            collect_list("packed_days").alias("packed_days"),
        )
        .sortWithinPartitions(*UNIT_KEY)
    )
    runs = posexplode(day_runs.run_bounds(col("days"))).alias("index", "run")
    first_event_facts = when(col("index") == 0, col("unit_facts")).alias("unit_facts")
    events = (
        add_monotonic_id(units, "plant_key")
        .withColumn("days", day_runs.unpack_days(col("packed_days")))
        .select("plant_key", *UNIT_KEY, "unit_facts", runs)
        .select("plant_key", *UNIT_KEY, "run.*", first_event_facts)
    )
    return make_ids_consecutive(
        add_monotonic_id(events, "outage_key"), "plant_key", "outage_key"
    )


def build_keyed_intervals(reports: DataFrame) -> DataFrame:
    """Return event intervals with ``plant_key`` and ``outage_key``, both consecutive from 1."""
    blocks = day_runs.pack_days(reports, UNIT_KEY, "period").repartitionByRange(
        *UNIT_KEY
    )
    return _blocks_to_keyed_intervals(blocks, lit(None)).drop("unit_facts")


def _build_name_aggregates() -> list[Column]:
    """Return the ``plant_name``, ``has_several_names`` and ``report_count`` aggregates for blocks."""
    # Wrap the name in a struct so that min and max do not skip nulls.
    name_struct = struct("facility_name")
    return [
        latest_name("packed_days.last"),
        (
            bool_or("has_several_names") | (F.min(name_struct) != F.max(name_struct))
        ).alias("has_several_names"),
        F.sum("report_count").alias("report_count"),
    ]


def _merge_named_blocks(blocks: DataFrame) -> DataFrame:
    """Merge per-name blocks into one row per unit and block of days, keeping the latest name."""
    merged = blocks.groupBy(*UNIT_KEY, "block").agg(
        day_runs.merge_packed_days(), *_build_name_aggregates()
    )
    return merged.withColumnRenamed("plant_name", "facility_name")


def build_keyed_units_and_intervals(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return units and event intervals with surrogate keys, from a single scan of the reports.

    Each unit row includes ``plant_name``, ``report_count`` and ``has_several_names``.
    """
    # Group by name to keep strings out of the large first aggregation's buffer, which avoids a sort.
    packed = day_runs.pack_days(reports, [*UNIT_KEY, "facility_name"], "period")
    # Sort by unit so that the repeated IDs and names are adjacent and compress well in the shuffle.
    named_blocks = (
        materialize(packed.sortWithinPartitions(*UNIT_KEY))
        .withColumnRenamed("packed_rows", "report_count")
        .withColumn("has_several_names", lit(False))
    )
    # Blocks rarely have multiple names, so pre-aggregating is only worth an extra shuffle for hot keys.
    _, is_hot_key = plan_shuffle(named_blocks, UNIT_KEY)
    blocks = named_blocks.where(~is_hot_key).unionByName(
        _merge_named_blocks(named_blocks.where(is_hot_key))
    )
    blocks = _merge_named_blocks(blocks.repartitionByRange(*UNIT_KEY))
    # Blocks do not overlap, so ordering by each block's last day orders their names correctly.
    keyed_intervals = _blocks_to_keyed_intervals(
        blocks, struct(*_build_name_aggregates())
    )
    units = keyed_intervals.where(isnotnull("unit_facts")).select(
        "plant_key", *UNIT_KEY, "unit_facts.*"
    )
    return units, keyed_intervals.drop("unit_facts")


def to_fact_rows(keyed_intervals: DataFrame) -> DataFrame:
    """Project intervals with surrogate keys to the outage fact table schema."""
    start_date_key = date_key(col("start_day")).alias("date_key")
    return keyed_intervals.select(
        "outage_key", "plant_key", start_date_key, *build_event_columns()
    )


def build_outage_fact(reports: DataFrame) -> DataFrame:
    """Build the outage fact table, deduplicating reports by unit and day."""
    return to_fact_rows(build_keyed_intervals(reports))


def _split_intervals_at_duplicates(reports: DataFrame) -> DataFrame:
    """Return the distinct intervals for :func:`build_outage_fact_split_at_duplicates`.

    When a day has duplicate reports, the first extends the preceding run, the last starts the
    following run, and any others become single-day events. ``times`` is each interval's count.
    """

    def build_event(last_day: Column, occurrences: Column) -> Column:
        return struct(
            date_add(last_day, 1).alias("end_day"),
            occurrences.cast("long").alias("times"),
        )

    unit_window = Window.partitionBy(*UNIT_KEY).orderBy("period")
    day = col("period")
    report_count = col("count")
    has_previous_day = col("joins_before")
    has_next_day = col("joins_after")
    single_day_count = (
        report_count - has_previous_day.cast("int") - has_next_day.cast("int")
    )
    return (
        aggregate_by_day(reports, UNIT_KEY, "period", count("*").alias("count"))
        .withColumns(
            {
                "joins_before": lag(day).over(unit_window).eqNullSafe(date_sub(day, 1)),
                "joins_after": lead(day).over(unit_window).eqNullSafe(date_add(day, 1)),
            }
        )
        .where((report_count > 1) | ~has_previous_day | ~has_next_day)
        .withColumn("next_cut", lead(day).over(unit_window))
        .select(
            *UNIT_KEY,
            day.alias("start_day"),
            inline(
                array(
                    build_event(day, single_day_count),
                    build_event(col("next_cut"), has_next_day),
                )
            ),
        )
        .where(col("times") > 0)
    )


def build_outage_fact_split_at_duplicates(reports: DataFrame) -> DataFrame:
    """Build the fact table with the legacy behavior, where a duplicate day starts a new event.

    Days 1, 2, 2, 3 produce the events 1-2 and 2-3. Use this to reconcile with older snapshots.
    """
    intervals = materialize(_split_intervals_at_duplicates(reports))
    plant_keys = add_row_numbers(
        intervals.select(*UNIT_KEY).distinct(), UNIT_KEY, "plant_key"
    )
    events = replicate_rows(
        lookup_join(intervals, plant_keys, UNIT_KEY, "inner"), "times", "copy"
    )
    sort_columns = ["plant_key", "start_day", "end_day", "copy"]
    return to_fact_rows(add_row_numbers(events, sort_columns, "outage_key"))


def label_reports(reports: DataFrame) -> DataFrame:
    """Add each report's event number, day within the event, and gap since the previous period."""
    return day_runs.label_day_runs(reports, UNIT_KEY, "period").select(
        *map(quoted, reports.columns),
        col("previous_day").alias("previous_period"),
        datediff("period", "previous_day").alias("gap_days"),
        col("run_number").cast("long").alias("event_number"),
        col("day_of_run").alias("day_of_event"),
    )


def bridge_gaps(reports: DataFrame, max_gap_days: int) -> DataFrame:
    """Collapse reports into outages, allowing gaps of up to ``max_gap_days`` unreported days."""
    run = col("run")
    first_day = run[0]
    last_day = element_at(run, -1)
    gaps = F.filter(run, lambda day, index: datediff(day, get(run, index - 1)) > 1)
    return (
        day_runs.collect_day_sets(reports, UNIT_KEY, "period")
        .select(
            *UNIT_KEY,
            explode(day_runs.split_runs(col("days"), max_gap_days)).alias("run"),
        )
        .select(
            *UNIT_KEY,
            first_day.alias("first_day"),
            last_day.alias("last_day"),
            size(run).alias("reported_days"),
            size(gaps).alias("gap_count"),
            days_to_hours(datediff(last_day, first_day) + 1).alias("duration_hours"),
        )
    )
