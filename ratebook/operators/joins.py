"""Skew-resistant equi-joins, for data where one key holds a large share of the rows.

All joins are null-safe: null keys compare equal, as in GROUP BY. Filter nulls first where they must not match.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    concat_ws,
    count,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from ratebook.functions.wide import all_of, fingerprint
from ratebook.workspace import (
    checkpoint,
    get_sort_partition_count,
    materialize,
    get_partition_count,
)

PAIRS_PER_SALT_BUCKET = 20_000
PAIRS_PER_TASK = 2_000_000
# Any key outside the top 10,000 accounts for less than 1/10,000 of the work and needs no salting.
MAX_SALTED_KEYS = 10_000
BROADCAST_BYTES = 64 * 2**20
# A broadcast join cannot salt a key, so it is only used when the broadcast side has at most this many rows per key.
BROADCAST_FAN_OUT = 64
_BYTES_PER_FIELD = 24
# Salt buckets are hash-partitioned, so each task needs several for the load to even out.
_SALT_BUCKETS_PER_TASK = 8
# A Bloom filter of this many 64-bit words can still be broadcast. Its false positive rate is 2% at 7 million keys.
MAX_SIEVE_WORDS = 2**20
_KEYS_PER_WORD = 4
# Offsets of the four 6-bit fields in a key's hash that select which bits it sets in a Bloom filter word.
_BLOOM_HASH_SHIFTS = (40, 46, 52, 58)
_SALT_PLAN_SCHEMA = pa.schema(
    {"key_hash": pa.int64(), "left_slices": pa.int32(), "right_slices": pa.int32()}
)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns.

    Also use this to join rows back to an aggregate of their group. A plain join would reuse the
    aggregate's partitioning, and adaptive query execution (AQE) cannot split a skewed partition of such a join.
    """
    right_key_names = {key: f"right_{key}" for key in keys}
    join_condition = all_of(
        f"{key} <=> {right_key}" for key, right_key in right_key_names.items()
    )
    return left.join(
        right.withColumnsRenamed(right_key_names), join_condition, how
    ).drop(*right_key_names.values())


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns, casting them to strings because an int and a bigint of equal value hash differently."""
    return fingerprint(f"STRING({key})" for key in keys)


def count_rows_per_key(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Count ``left_rows`` and ``right_rows`` per ``key_hash`` in a single pass over only the key columns.

    The key columns named in ``extra_cols`` are returned alongside the hash.
    """
    key_cols = [key_hash(keys).alias("key_hash"), *extra_cols]
    combined_df = left.select(*key_cols, lit(True).alias("is_left")).union(
        right.select(*key_cols, lit(False))
    )
    return combined_df.groupBy("key_hash", *extra_cols).agg(
        expr("COUNT_IF(is_left) AS left_rows"),
        expr("COUNT_IF(NOT is_left) AS right_rows"),
    )


def count_join_rows(sizes: DataFrame) -> int:
    """Compute the inner join's row count from the output of :func:`count_rows_per_key`, without running the join."""
    return sizes.selectExpr("SUM(left_rows * right_rows)").first()[0] or 0


def _plan_salting(
    sizes: DataFrame, salt_right: bool, pairs_per_slice: int
) -> list[dict]:
    """Return the hash and per-side salt bucket counts of each key that is too large for one task."""
    skewed_keys = (
        sizes.withColumns(
            {
                name: expr(f"DOUBLE(GREATEST({name}, 1))")
                for name in ("left_rows", "right_rows")
            }
        )
        .filter(f"left_rows * right_rows > {pairs_per_slice}")
        .orderBy(expr("left_rows * right_rows").desc())
        .select("key_hash", "left_rows", "right_rows")
        .take(MAX_SALTED_KEYS)
    )
    max_buckets = _SALT_BUCKETS_PER_TASK * get_partition_count(sizes.sparkSession)
    salt_plan = []
    for hash_value, left_rows, right_rows in skewed_keys:
        buckets = min(math.ceil(left_rows * right_rows / pairs_per_slice), max_buckets)
        # Equal left and right row counts per bucket minimize row replication.
        right_buckets = (
            min(max(round(math.sqrt(buckets * right_rows / left_rows)), 1), buckets)
            if salt_right
            else 1
        )
        left_buckets = math.ceil(buckets / right_buckets)
        salt_plan.append(
            {
                "key_hash": hash_value,
                "left_slices": left_buckets,
                "right_slices": right_buckets,
            }
        )
    return salt_plan


def _salt_rows(
    df: DataFrame, salt_plan: list[dict], side: str, other: str
) -> DataFrame:
    """Assign each row to one salt bucket of its ``side`` and replicate it for every bucket of the ``other`` side."""
    plan_df = broadcast(
        df.sparkSession.createDataFrame(
            pa.Table.from_pylist(salt_plan, _SALT_PLAN_SCHEMA)
        )
    )
    joined_df = df.join(plan_df, "key_hash", "left")
    salted_df = joined_df.filter(f"COALESCE({side}_slices, 1) = 1").withColumn(
        f"{side}_slice", lit(0)
    )
    if any(entry[f"{side}_slices"] > 1 for entry in salt_plan):
        # Salting by row position also spreads duplicate rows; sorting first keeps it deterministic on task retry.
        skewed_df = joined_df.filter(f"{side}_slices > 1").sortWithinPartitions(
            fingerprint(f"`{c}`" for c in df.columns)
        )
        salt = expr(
            f"INT(PMOD(XXHASH64(MONOTONICALLY_INCREASING_ID()), {side}_slices))"
        )
        salted_df = salted_df.union(skewed_df.withColumn(f"{side}_slice", salt))
    exploded_salt = expr(
        f"EXPLODE(SEQUENCE(0, COALESCE({other}_slices, 1) - 1)) AS {other}_slice"
    )
    return salted_df.select(*df.columns, f"{side}_slice", exploded_salt)


def _allocate_partition_ranges(
    sizes: DataFrame, gather_by: Sequence[str], work: str
) -> DataFrame:
    """Allocate each ``gather_by`` value a contiguous range of partitions proportional to its ``work``.

    Ranges are expressed as fractions of the partition count. ``gather_by`` must have low cardinality.
    """
    cumulative_work = F.sum("work").over(Window.orderBy(*gather_by))
    total_work = F.sum("work").over(Window.partitionBy())
    range_cols = {
        "run_start": (cumulative_work - col("work")) / total_work,
        "run_length": col("work") / total_work,
    }
    ranges_df = (
        sizes.groupBy(*gather_by).agg(expr(f"{work} AS work")).withColumns(range_cols)
    )
    return checkpoint(ranges_df.drop("work"))


def _repartition_into_ranges(
    df: DataFrame,
    ranges_df: DataFrame,
    gather_by: Sequence[str],
    hash_cols: Sequence[str],
    num_partitions: int,
) -> DataFrame:
    """Hash-partition rows by ``hash_cols`` within their ``gather_by`` value's range, adding the ID as ``run_task``."""
    position = (
        col("run_start")
        + col("run_length") * pmod(xxhash64(*hash_cols), lit(2**30)) / 2**30
    )
    partition_id = least(
        (position * num_partitions).cast("int"), lit(num_partitions - 1)
    )
    assigned_df = null_safe_join(df, broadcast(ranges_df), gather_by).select(
        *df.columns, partition_id.alias("run_task")
    )
    return assigned_df.repartitionById(num_partitions, "run_task")


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
    pairs_per_slice: int = PAIRS_PER_SALT_BUCKET,
    pairs_per_task: int = PAIRS_PER_TASK,
    gather_by: Sequence[str] = (),
) -> DataFrame:
    """Run a shuffle join that balances output rows across tasks, even for many-to-many keys.

    AQE balances a join's input bytes, not its output rows. So one pass over the key columns counts the
    matching row pairs, which sets the partition count; wide rows get more partitions, so that each task
    can sort in memory. Each skewed key is salted into a grid of buckets that are joined
    separately. ``how`` is inner, left, left_semi or left_anti.
    Pass an already checkpointed result of :func:`count_rows_per_key` as ``sizes`` to skip the counting pass.
    ``gather_by`` names low-cardinality keys; each value is clustered into only as many partitions as its pairs need.
    """
    sizes = (
        checkpoint(count_rows_per_key(left, right, keys, gather_by))
        if sizes is None
        else sizes
    )
    key_cols = {"key_hash": key_hash(keys), "key_fields": struct(*keys)}
    left, right = left.withColumns(key_cols), right.withColumns(key_cols).drop(
        *set(keys).difference(gather_by)
    )
    join_keys = list(key_cols)
    if salt_plan := _plan_salting(sizes, how == "inner", pairs_per_slice):
        left, right = _salt_rows(left, salt_plan, "left", "right"), _salt_rows(
            right, salt_plan, "right", "left"
        )
        join_keys += ["left_slice", "right_slice"]
    output_rows_sql = "left_rows * right_rows" if how in ("inner", "left") else "0"
    input_fields_sql = f"left_rows * {len(left.columns) + len(keys)} + right_rows * {len(right.columns) + len(keys)}"
    work_sql = f"SUM(GREATEST({output_rows_sql}, left_rows + right_rows))"
    total_work, total_fields = sizes.selectExpr(
        work_sql, f"SUM({input_fields_sql})"
    ).first()
    num_partitions = max(
        get_sort_partition_count(left.sparkSession, total_fields or 0),
        math.ceil((total_work or 0) / pairs_per_task),
    )
    if gather_by:
        ranges_df = _allocate_partition_ranges(sizes, gather_by, work_sql)
        left, right = (
            _repartition_into_ranges(
                df, ranges_df, gather_by, join_keys, num_partitions
            )
            for df in (left, right)
        )
        join_keys.append("run_task")
    else:
        left, right = left.repartition(num_partitions, *join_keys), right.repartition(
            num_partitions, *join_keys
        )
    return left.join(right.drop(*gather_by), join_keys, how).drop(*join_keys)


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate an upper bound on a row's size in bytes in a broadcast table."""
    row_text = concat_ws("", *(expr(f"STRING(`{name}`)") for name in df.columns))
    return octet_length(row_text) + _BYTES_PER_FIELD * len(df.columns)


def adaptive_inner_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    broadcast_bytes: int = BROADCAST_BYTES,
    gather_by: Sequence[str] = (),
) -> DataFrame | None:
    """Inner join a large ``left`` side with ``right``, returning None if the result is empty.

    If ``right`` is small and has low fan-out per key, it is broadcast to avoid shuffling ``left``.
    Otherwise this falls back to :func:`balanced_join`. ``gather_by`` names keys whose values should be clustered into
    few partitions, as for a partitioned write; then either strategy shuffles ``left`` once and never the join output.
    """
    key_stats_df = right.groupBy(*keys).agg(
        count("*").alias("repeats"), F.sum(_estimate_row_bytes(right)).alias("size")
    )
    fan_out, size_bytes = key_stats_df.selectExpr(
        "COALESCE(MAX(repeats), 0)", "COALESCE(SUM(size), 0)"
    ).first()
    if size_bytes <= broadcast_bytes and fan_out <= BROADCAST_FAN_OUT:
        is_empty = null_safe_join(left, broadcast(right), keys).isEmpty()
        clustered_df = left.hint("rebalance", *gather_by) if gather_by else left
        return (
            None if is_empty else null_safe_join(clustered_df, broadcast(right), keys)
        )
    sizes = checkpoint(count_rows_per_key(left, right, keys, gather_by))
    return (
        balanced_join(left, right, keys, sizes=sizes, gather_by=gather_by)
        if count_join_rows(sizes)
        else None
    )


class KeyBloomFilter:
    """A Bloom filter over the keys of ``df``, stored as a table of 64-bit words that is always small enough to broadcast.

    It has no false negatives. The false positive rate rises as more bits are set.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], row_count: int):
        self.keys = keys
        self.size = min(row_count // _KEYS_PER_WORD + 1, MAX_SIEVE_WORDS)
        words_df = (
            self._placed(df)
            .groupBy("sieve_word")
            .agg(bit_or("sieve_mask").alias("sieve_bits"))
        )
        self.words = materialize(words_df, "sieve")

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df``, without a shuffle, into rows whose key may be present and rows whose key is definitely absent."""
        probed_df = self._placed(df).join(broadcast(self.words), "sieve_word", "left")
        may_match = expr("(sieve_mask & COALESCE(sieve_bits, 0)) = sieve_mask")
        temp_cols = ["sieve_hash", "sieve_word", "sieve_mask", "sieve_bits"]
        return probed_df.filter(may_match).drop(*temp_cols), probed_df.filter(
            ~may_match
        ).drop(*temp_cols)

    def _placed(self, df: DataFrame) -> DataFrame:
        mask_sql = " | ".join(
            f"SHIFTLEFT(1L, INT(SHIFTRIGHT(sieve_hash, {shift}) & 63))"
            for shift in _BLOOM_HASH_SHIFTS
        )
        bloom_cols = {
            "sieve_word": expr(f"PMOD(sieve_hash, {self.size})"),
            "sieve_mask": expr(mask_sql),
        }
        return df.withColumn("sieve_hash", key_hash(self.keys)).withColumns(bloom_cols)


class Lookup:
    """A lookup table to join large tables against, with its size estimated once up front.

    It is broadcast if small enough, which avoids shuffling the large side.
    Otherwise it is joined with :func:`balanced_join`. Semi and anti joins then shuffle only the rows that
    a :class:`KeyBloomFilter` cannot rule out.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], broadcast_bytes: int = BROADCAST_BYTES
    ):
        self.rows = df
        self.keys = keys
        self.row_count, size_bytes = df.select(
            count("*"), F.sum(_estimate_row_bytes(df))
        ).first()
        self.is_small = (size_bytes or 0) <= broadcast_bytes

    def join(
        self,
        large_df: DataFrame,
        how: str = "inner",
        on: Sequence[str] | None = None,
        stage_candidates: bool = False,
    ) -> DataFrame:
        """Join ``large_df``, as the left side, with this table on the ``on`` columns (default: all its keys).

        ``stage_candidates`` materializes the rows that pass the Bloom filter, so that counting and joining them scans
        ``large_df`` once instead of twice. This is worthwhile when they are a small fraction of it.
        """
        keys = on or self.keys
        if self.is_small:
            return null_safe_join(large_df, broadcast(self.rows), keys, how)
        if how not in ("left_semi", "left_anti"):
            return balanced_join(large_df, self.rows, keys, how)
        candidates_df, unmatched_df = KeyBloomFilter(
            self.rows, keys, self.row_count
        ).split(large_df)
        if stage_candidates:
            candidates_df = materialize(candidates_df, "sieved")
        joined_df = balanced_join(candidates_df, self.rows, keys, how)
        return unmatched_df.unionByName(joined_df) if how == "left_anti" else joined_df
