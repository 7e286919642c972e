"""Hot key detection and skew-aware joins.

Spark's built-in skew handling is based on compressed size, so it misses hot keys whose rows compress well, and by
default it detects no skew at all above 2,000 shuffle partitions. The joins here do not depend on it.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillwise.plans.frames import estimate_size_bytes, anti_join, union_all
from tillwise.plans.staging import stage
from tillwise.plans.statistics import KeySample, get_stats

Aggregate = Callable[[Column | str], Column]
# Maps each hot key to its row count as a multiple of the average shuffle partition size.
HotKeys = dict[object, float]

# Keys with at most this many rows are never treated as hot.
HOT_KEY_MIN_ROWS_CONF = "spark.tillwise.hotKey.minRows"
_DEFAULT_MIN_ROWS = 20_000

# Key counts are estimated from a sample in which the smallest hot key has about this many rows.
_TARGET_SAMPLE_ROWS = 500
_MIN_ROWS_PER_PARTITION = 100
# Skip sampling for tables smaller than this many bytes times the minimum row count of a hot key.
_SMALL_ROW_BYTES = 16
# Stored statistics track as many keys as there are shuffle partitions, clamped to this range.
_SKETCH_CAPACITY_RANGE = (64, 100_000)

# Balanced partitioning hashes keys into this many slots, which bounds the single-task running sum and the broadcast.
_NUM_HASH_SLOTS = 1 << 16

_SALT, _SLOT = "_salt", "_slot"


class SkewSettings(NamedTuple):
    """Session settings that determine the hot key threshold."""

    partitions: int
    min_rows: int

    @classmethod
    def of(cls, spark: SparkSession) -> SkewSettings:
        partitions = spark.conf.get("spark.sql.shuffle.partitions")
        return cls(
            int(partitions),
            int(spark.conf.get(HOT_KEY_MIN_ROWS_CONF, str(_DEFAULT_MIN_ROWS))),
        )

    def hot_among(
        self, key_counts: Iterable[tuple[object, float]], total_rows: float
    ) -> HotKeys:
        """Return the hot keys, given the row counts of the most frequent keys and of the whole table."""
        avg_rows = total_rows / self.partitions
        threshold = max(self.min_rows, avg_rows)
        return {
            key: count / avg_rows
            for key, count in key_counts
            if key is not None and count > threshold
        }


class KeyPartitioning(NamedTuple):
    """A partitioning by key into `tasks` partitions, using the ranges in `stretches` if set and hashing otherwise."""

    tasks: int
    stretches: DataFrame | None = None


def plan_balanced_partitioning(
    key: str, tasks: int, *sources: tuple[DataFrame, int]
) -> KeyPartitioning:
    """Plan a partitioning that balances load across tasks. Each source is a (DataFrame, load per row) pair.

    With hash partitioning, large keys can collide in one task, and the imbalance grows with the number of tasks.
    Instead, keys get consecutive ranges proportional to their load, and the full range is split into equal parts.
    """
    if not any(_should_check_skew(df) for df, _ in sources):
        return KeyPartitioning(tasks)
    loads = union_all(
        df.select(_hash_slot(key), lit(load).alias("load")) for df, load in sources
    )
    slots = loads.groupBy(_SLOT).agg(F.sum("load").alias("_width"))
    running_window = Window.orderBy(_SLOT)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    range_columns = {
        "_start": F.sum("_width").over(running_window) - col("_width"),
        "_task_width": ceil(F.sum("_width").over(full_window) / tasks),
    }
    return KeyPartitioning(tasks, stage(slots.withColumns(range_columns), "stretches"))


def find_hot_keys(rows: DataFrame, key: str, tasks: int = 0) -> HotKeys:
    """Find keys with more rows than an average shuffle partition. There are always fewer of them than partitions.

    Uses the table's key statistics if available, and samples otherwise. Hot keys only affect the query plan, never
    the result. With statistics, `tasks` replaces the shuffle partition count if it is larger.
    """
    settings = SkewSettings.of(rows.sparkSession)
    stats = get_stats(rows)
    if not _should_check_skew(rows):
        return {}
    if key in stats.weighed:
        counts = stats.key_counts()
        settings = settings._replace(partitions=max(settings.partitions, tasks))
        return settings.hot_among(counts.heaviest[key], counts.rows)
    fraction = create_key_sample(rows.sparkSession, [key]).fraction
    return find_weighted_hot_keys(
        rows.select(key).sample(fraction, seed=0), key, lit(1 / fraction)
    )


def find_weighted_hot_keys(
    counts: DataFrame, key: str, weight: Column, tasks: int = 0
) -> HotKeys:
    """Like `find_hot_keys`, but each input row represents `weight` rows."""
    settings = SkewSettings.of(counts.sparkSession)
    rollup_df = counts.rollup(key).agg(F.sum(weight).alias("rows"))
    settings = settings._replace(partitions=max(settings.partitions, tasks))
    top_counts = rollup_df.orderBy(desc("rows")).take(settings.partitions + 1)
    return settings.hot_among(top_counts, top_counts[0].rows if top_counts else 0)


def create_key_sample(spark: SparkSession, keys: Sequence[str]) -> KeySample:
    """Create a sampling configuration for detecting hot values in the `keys` columns.

    More partitions mean more tasks and larger hot keys, so the sample fraction drops and per-task sketches stay small.
    """
    (partitions, min_rows), (min_size, max_size) = (
        SkewSettings.of(spark),
        _SKETCH_CAPACITY_RANGE,
    )
    min_hot_rows = max(
        min_rows, partitions * _MIN_ROWS_PER_PARTITION, _TARGET_SAMPLE_ROWS
    )
    return KeySample(
        tuple(keys),
        _TARGET_SAMPLE_ROWS / min_hot_rows,
        min(max(partitions, min_size), max_size),
    )


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: str | Sequence[str],
    spread_by: str,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting hot keys by the `spread_by` column to spread them across tasks.

    `hot` applies to the last join key. Lookup rows for a hot key are replicated once per salt, for at most
    eight copies per shuffle partition across all hot keys. No broadcast is forced.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    hot = find_hot_keys(rows, keys[-1]) if hot is None else hot
    if not hot:
        return rows.join(lookup, keys, how)
    salted, replicated = _salt_hot_keys(rows, lookup, keys[-1], spread_by, hot)
    return salted.join(replicated, [*keys, _SALT], how).drop(_SALT)


def join_and_aggregate(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    group_by: Sequence[str],
    aggregates: Sequence[Column],
    *,
    spread_by: str,
    spread: KeyPartitioning,
) -> DataFrame:
    """Compute `rows.join(lookup, keys).groupBy(group_by).agg(*aggregates)` in one shuffle instead of two.

    Both sides are partitioned by the first key only, and values that span tasks are split further by `spread_by`.
    Both columns must be in `group_by`. A join would shuffle on all its keys, so rows are matched with a window.
    """
    values = struct(*(name for name in lookup.columns if name not in keys))
    entries = lookup.select(*keys, values.alias("_entry"))
    salted, replicated = _assign_tasks_by_range(
        rows, entries, keys[0], spread_by, spread.stretches
    )
    combined = salted.unionByName(replicated, allowMissingColumns=True).dropna(
        subset=list(keys)
    )
    if spread.stretches is None:
        combined = combined.repartition(spread.tasks, keys[0], _SALT)
    else:
        combined = combined.repartitionById(spread.tasks, _SALT)
    matches = collect_list("_entry").over(Window.partitionBy(*reversed(keys), _SALT))
    joined = combined.withColumn("_matches", matches).filter(col("_entry").isNull())
    return (
        joined.select(*salted.columns, inline("_matches"))
        .groupBy(*group_by, _SALT)
        .agg(*aggregates)
        .drop(_SALT)
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner", tasks: int = 0
) -> DataFrame:
    """Perform an inner or left join of two potentially large tables when there is no column to salt hot keys by.

    Non-hot keys use a sort-merge join. The few lookup rows for hot keys are staged, so Spark knows their size and
    can broadcast them instead of shuffling the hot rows. If given, `tasks` sets the merge join's partition count,
    unless `lookup` is already partitioned by the key, as it is after an aggregation.
    """

    def merge_join(df: DataFrame) -> DataFrame:
        return (df.repartition(tasks, key) if tasks else df).join(
            lookup.hint("merge"), key, how
        )

    hot = find_hot_keys(rows, key)
    if not hot:
        return merge_join(rows)
    is_hot = col(key).isin(list(hot))
    hot_result = rows.filter(is_hot).join(
        stage(lookup.filter(is_hot), "hot-lookup"), key, how
    )
    return merge_join(rows.filter(~is_hot | col(key).isNull())).unionByName(hot_result)


def without_keys(
    rows: DataFrame, keys: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Anti-join `rows` against `keys` on all columns of `keys`. `hot` applies to the first of those columns.

    The few entries for hot keys are staged, so Spark can broadcast them instead of shuffling the hot rows.
    """
    hot = find_hot_keys(rows, keys.columns[0]) if hot is None else hot
    if not hot:
        return anti_join(rows, keys, *keys.columns)
    first_key = col(keys.columns[0])
    is_hot = first_key.isin(list(hot))
    hot_result = rows.filter(is_hot).join(
        stage(keys.filter(is_hot).distinct(), "hot-keys"), keys.columns, "left_anti"
    )
    return anti_join(
        rows.filter(~is_hot | first_key.isNull()), keys, *keys.columns
    ).unionByName(hot_result)


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join, salting every key by the `spread_by` column.

    Lookup rows are replicated only for salts that occur with their key, so rare keys need no extra copies.
    """
    salted = _with_salt(rows, spread_by)
    replicated = salted.select(key, _SALT).distinct().join(lookup, key)
    return salted.join(replicated, [key, _SALT], how).drop(_SALT)


def with_group_totals(
    rows: DataFrame,
    key: str,
    spread_by: str,
    having: Column | None = None,
    **totals: tuple[Aggregate, Column | str],
) -> DataFrame:
    """Add per-key aggregates, like a window function, but without shuffling all rows of a key to one task.

    Each of `totals` is a (function, value) pair. The function must be able to merge its own partial results, like
    `min`, `max` and `sum`. Rows are dropped if their key is null or their totals do not satisfy `having`.
    """
    salted = _with_salt(rows, spread_by)
    key_window = Window.partitionBy(key)
    partials = salted.groupBy(key, _SALT).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in totals.items())
    )
    merged = partials.withColumns(
        {name: agg_fn(name).over(key_window) for name, (agg_fn, _) in totals.items()}
    )
    return salted.join(
        merged if having is None else merged.filter(having), [key, _SALT]
    ).drop(_SALT)


def allow_skew_split(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it on its grouping keys to potentially skewed data.

    Spark splits a skewed join partition only if it shuffles both sides for the join, so the aggregate's
    existing partitioning is discarded.
    """
    return aggregated_df.hint("rebalance")


def _salt_hot_keys(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str, hot: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Return `rows` with a salt column, and `lookup` with each row replicated once per salt of its key."""
    keys_by_salt_count = defaultdict(list)
    for value, partitions in hot.items():
        keys_by_salt_count[4 << math.ceil(math.log2(partitions))].append(value)
    num_salts = coalesce(
        *(when(col(key).isin(values), n) for n, values in keys_by_salt_count.items()),
        lit(1),
    )
    salted = rows.withColumn(_SALT, pmod(F.hash(spread_by), num_salts))
    return salted, lookup.withColumn(_SALT, explode(sequence(lit(0), num_salts - 1)))


def _assign_tasks_by_range(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    slot_ranges: DataFrame | None,
) -> tuple[DataFrame, DataFrame]:
    """Return `rows` with a task number as salt, and `lookup` with each row replicated to every task of its key.

    Keys without a range are not split, so the join result does not depend on `slot_ranges`.
    """
    if slot_ranges is None:
        return _salt_hot_keys(rows, lookup, key, spread_by, {})

    def task_at(offset: Column) -> Column:
        return coalesce(
            floor((col("_start") + offset) / col("_task_width")), _SLOT
        ).cast("int")

    def with_task(df: DataFrame, task: Column) -> DataFrame:
        with_ranges = df.select("*", _hash_slot(key)).join(
            broadcast(slot_ranges), _SLOT, "left"
        )
        return with_ranges.select(*df.columns, task.alias(_SALT))

    row_task = task_at(pmod(xxhash64(spread_by), "_width"))
    lookup_tasks = explode(sequence(task_at(lit(0)), task_at(col("_width") - 1)))
    return with_task(rows, row_task), with_task(lookup, lookup_tasks)


def _hash_slot(key: str) -> Column:
    return pmod(xxhash64(col(key).cast("string")), lit(_NUM_HASH_SLOTS)).alias(_SLOT)


def _should_check_skew(rows: DataFrame) -> bool:
    return (
        estimate_size_bytes(rows)
        >= SkewSettings.of(rows.sparkSession).min_rows * _SMALL_ROW_BYTES
    )


def _with_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    partitions = SkewSettings.of(rows.sparkSession).partitions
    return rows.withColumn(
        _SALT, pmod(xxhash64(spread_by), lit(partitions)).cast("int")
    )
