"""Skew-resistant joins and deduplication."""

from collections.abc import Callable, Sequence
from copy import copy

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from closebook.sources.scratch import checkpoint_dataframe, sized

# Maximum number of hot keys (16 bytes each) to broadcast. Larger sets use a shuffle join.
_BROADCAST_KEYS = 200_000


class SaltedRows:
    """A DataFrame whose hot keys are detected once and reused across salted joins.

    Each key with more than `rows_per_task` rows gets a salt count proportional to its row count. In `join`, a row's
    salt is a hash of `spread_by` and its partition ID, so duplicate rows are also spread across tasks.
    """

    def __init__(
        self,
        facts: DataFrame,
        on: Sequence[str],
        spread_by: Sequence[str],
        rows_per_task: int = 50_000,
    ):
        self.facts = facts
        self.on = list(on)
        self.spread_by = list(spread_by)
        hot_keys = (
            facts.groupBy(xxhash64(*on).alias("key_hash"))
            .agg(ceil(count("*") / rows_per_task).cast("int").alias("salts"))
            .filter(col("salts") > 1)
        )
        collected = hot_keys.limit(_BROADCAST_KEYS + 1).toArrow()
        if len(collected) > _BROADCAST_KEYS:
            self._hot = checkpoint_dataframe(hot_keys)
        else:
            self._hot = (
                broadcast(facts.sparkSession.createDataFrame(collected))
                if len(collected)
                else None
            )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "SaltedRows":
        """Return a copy with `func` applied. `func` must preserve the join keys.

        The hot key counts are reused, so an expensive transformation does not have to run just to count keys.
        """
        transformed = copy(self)
        transformed.facts = func(self.facts)
        return transformed

    def join(self, lookup: DataFrame, how: str, size_first: bool = False) -> DataFrame:
        """Join to a `lookup` with few rows per key. `how` is `inner`, `left`, `left_semi` or `left_anti`.

        Only lookup rows for hot keys are replicated per salt. With no hot keys, this is a plain join.

        Replication inflates Spark's size estimate for the lookup, so Spark may shuffle the facts and then broadcast
        the lookup anyway. `size_first` materializes the replicated lookup so Spark can choose the join strategy up
        front from its actual size.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a {how} join would repeat the copied lookup rows")
        if self._hot is None:
            return self.facts.join(lookup, self.on, how)
        replicated_lookup = (
            sized(self.copied(lookup)) if size_first else self.copied(lookup)
        )
        return (
            self.salted(spark_partition_id())
            .join(replicated_lookup, [*self.on, "salt"], how)
            .drop("salt")
        )

    def salted(self, *extra_columns: Column) -> DataFrame:
        """Return the facts with a `salt` hashed from `spread_by` and `extra_columns`. It is 0 unless the key is hot."""
        salt = pmod(F.hash(*self.spread_by, *extra_columns), col("salts"))
        return self._with_salts(self.facts).select(
            *self.facts.columns, salt.alias("salt")
        )

    def copied(self, lookup: DataFrame) -> DataFrame:
        """Replicate each `lookup` row once per `salt` value of its key."""
        exploded_salt = explode(sequence(lit(0), col("salts") - 1))
        return self._with_salts(lookup).select(
            *lookup.columns, exploded_salt.alias("salt")
        )

    def _with_salts(self, df: DataFrame) -> DataFrame:
        if self._hot is None:
            return df.withColumn("salts", lit(1))
        join_keys = (
            col(name).cast(self.facts.schema[name].dataType.simpleString())
            for name in self.on
        )
        joined = df.join(self._hot, xxhash64(*join_keys) == col("key_hash"), "left")
        return joined.withColumn("salts", coalesce("salts", lit(1)))


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: Sequence[str],
    rows_per_task: int = 50_000,
) -> DataFrame:
    """Join `facts` to a `lookup` with few rows per key, salting hot keys to spread them across tasks."""
    return SaltedRows(facts, on, spread_by, rows_per_task).join(lookup, how)


def first_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by `order_by`. Uses partial aggregation before the shuffle."""
    return _reduce_per_key(df, key_columns, order_by, min_by)


def last_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the last row by `order_by`. Uses partial aggregation before the shuffle."""
    return _reduce_per_key(df, key_columns, order_by, max_by)


def _reduce_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str], agg_func
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in key_columns]
    aggregated = df.groupBy(*key_columns).agg(
        agg_func(struct(*value_columns), struct(*order_by)).alias("picked")
    )
    return aggregated.select(*key_columns, "picked.*")
