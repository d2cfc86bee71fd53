"""Skew-aware joins of a large DataFrame to a lookup table, using hot-key salting."""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from plumeledger.functions.quoting import identifier

SAMPLE_FRACTION = 0.02
# Minimum number of sampled rows needed to estimate a key's frequency.
MIN_SAMPLED_ROWS = 10
# Salt buckets are sized so that at least this many fit in an average shuffle partition.
SALT_BUCKETS_PER_PARTITION = 32

_SALT_COLUMN = "_salt"


class HotKeySample:
    """Detects the hot keys of ``df`` for several joins from one shared, lazily computed sample."""

    def __init__(self, df: DataFrame, *join_key_sets: Sequence[str]):
        self._rows = df
        self._joins = [list(keys) for keys in join_key_sets]
        self._partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def hot_keys(self, keys: Sequence[str]) -> dict[int, int]:
        """Return ``{key hash: salt bucket count}`` for the most frequent keys that exceed one bucket."""
        key_counts = {
            key_hash: count
            for join_index, key_hash, count in self._largest
            if join_index == self._joins.index(list(keys))
        }
        bucket_size = key_counts.pop(None, 0) / (
            self._partitions * SALT_BUCKETS_PER_PARTITION
        )
        return {
            key_hash: 2 ** math.ceil(math.log2(count / bucket_size))
            for key_hash, count in key_counts.items()
            if count >= MIN_SAMPLED_ROWS and count > bucket_size
        }

    @cached_property
    def _largest(self) -> list[Row]:
        """Collect the sample totals and the top key counts, limited to two keys per join and shuffle partition.

        Any remaining key fills less than half a partition.
        """
        hashes = F.array(*[F.xxhash64(*keys) for keys in self._joins])
        sampled = self._rows.sample(fraction=SAMPLE_FRACTION, seed=0).select(
            F.posexplode(hashes).alias("join", "key")
        )
        key_counts = (
            sampled.rollup("join", "key")
            .count()
            .orderBy(F.desc("count"), "key", "join")
        )
        return key_counts.head(len(self._joins) * (2 * self._partitions + 1) + 1)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    sample_from: DataFrame | HotKeySample | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Perform ``df.join(lookup, on, how)`` without sending all rows of a hot key, including null, to one task.

    If the lookup is under the session's broadcast threshold, Spark broadcasts it and no shuffle is needed.
    Otherwise, hot keys are detected by sampling; their rows are salted and only their lookup rows are
    replicated. Rows with a null key are distributed evenly. Sampling affects partitioning, never the result.

    ``sample_from`` is a cheaper DataFrame with a similar key distribution, for when ``df`` is expensive to compute.
    The salt is derived from the input partition id, plus the ``spread_by`` columns if a finer split is needed,
    so no other columns have to be read. Streams cannot be sampled; pre-aggregate their duplicate keys first.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A lookup join keeps no unmatched lookup rows, so it cannot be {how!r}."
        )
    if any(
        df.schema[key].dataType.simpleString()
        != lookup.schema[key].dataType.simpleString()
        for key in keys
    ):
        raise TypeError(
            f"The keys {keys} must have the same types on both sides to hash alike."
        )
    if _fits_broadcast(lookup):
        return df.join(lookup, keys, how)

    if not isinstance(sample_from, HotKeySample):
        sample_from = HotKeySample(df if sample_from is None else sample_from, keys)
    num_buckets = _salt_bucket_count(
        keys, {} if df.isStreaming else sample_from.hot_keys(keys)
    )
    # Unlike a random salt, this is deterministic across task retries.
    raw_salt = F.shiftright(F.hash(*keys, *spread_by), 1) + F.spark_partition_id()
    has_null_key = F.expr(" OR ".join(f"{identifier(key)} IS NULL" for key in keys))
    salt = (
        F.when(has_null_key, raw_salt)
        .when(num_buckets > 1, F.pmod(raw_salt, num_buckets))
        .otherwise(0)
    )
    replicated_lookup = lookup.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return (
        df.withColumn(_SALT_COLUMN, salt)
        .join(replicated_lookup, [*keys, _SALT_COLUMN], how)
        .drop(_SALT_COLUMN)
    )


def _salt_bucket_count(keys: Sequence[str], hot_keys: dict[int, int]) -> Column:
    """Return the salt bucket count for a row's key. Counts are powers of two, so a few ``IN`` checks suffice."""
    if not hot_keys:
        return F.lit(1)
    hash_expr = f"xxhash64({', '.join(map(identifier, keys))})"
    cases = [
        f"WHEN {hash_expr} IN ({', '.join(f'{key_hash}L' for key_hash in hot_keys if hot_keys[key_hash] == count)}) THEN {count}"
        for count in sorted(set(hot_keys.values()), reverse=True)
    ]
    return F.expr(f"CASE {' '.join(cases)} ELSE 1 END")


def _fits_broadcast(lookup: DataFrame) -> bool:
    threshold = lookup.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        threshold > 0
        and int(lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )
