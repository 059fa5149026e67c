"""Keyed Parquet tables with insert-if-absent and upsert.

Plain Parquet cannot update a row, and overwriting files in place loses data if a job fails midway. Every write
therefore goes to a new numbered directory and is committed only once it has a `_SUCCESS` marker:

    0000000000-create-64/                           an empty table with 64 buckets
    0000000001-base-64/bucket=0/period=20243/...    a full snapshot of the table
    0000000002-append-64/bucket=5/period=20244/...  appended rows
    0000000003-rewrite-64/bucket=5/period=20244/... replacement data for the partitions it contains

Rows are hashed into buckets, optionally partitioned by period, and sorted by key within files, so a small write
rewrites few partitions and a single-symbol read scans one bucket. A table supports one writer at a time and any number
of readers; a write that detects a concurrent commit fails without committing. This module never deletes data;
`Table.superseded` lists what a retention job may remove.
"""

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    quarter,
    row_number,
    struct,
    year,
)
from pyspark.sql.types import BooleanType, DateType, DecimalType, LongType, StructType

from closebook.schemas import build_schema
from closebook.sources.files import Folder
from closebook.sources.scratch import checkpoint_dataframe

_TARGET_BUCKET_BYTES = 256 << 20
_MIN_BUCKET_BYTES = 64 << 10
_MAX_BUCKETS = 50_000
_DELTA_ENCODED_TYPES = (DateType, DecimalType, LongType)
_SCHEMA_FILE = "_schema.txt"
_UPSERTED = "_upserted"
_WRITE_FOLDER_PATTERN = re.compile(
    r"\d{10}-(create|base|append|rewrite)-(\d+)(?:-([\w-]+))?"
)


class ConcurrentWriteError(RuntimeError):
    """Another writer changed the table during this write. The write was not committed and can be retried."""


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, unique key, and the subset of key columns used for bucketing.

    `quarters_of` names a date or timestamp key column used to partition each bucket by calendar quarter.
    """

    schema: StructType
    key: tuple[str, ...]
    bucket_by: tuple[str, ...]
    quarters_of: str | None = None


class _Write(NamedTuple):
    folder: str
    kind: str
    buckets: int
    label: str | None


def min_bucket_count(size_bytes: int) -> int:
    """Return the smallest bucket count that keeps buckets within the target size, capped at `_MAX_BUCKETS`."""
    return min(max(1, math.ceil(size_bytes / _TARGET_BUCKET_BYTES)), _MAX_BUCKETS)


def choose_bucket_count(spark: SparkSession, size_bytes: int) -> int:
    """Return a bucket count that meets the target size and uses every core, unless that would create tiny files."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_BUCKET_BYTES
    )
    return max(2, parallelism, min_bucket_count(size_bytes))


def _find_key_overlap(
    incoming_df: DataFrame, existing_df: DataFrame, date_col: str
) -> DataFrame:
    """For each incoming series, return its already stored dates (`repeated`) and whether any are new (`has_new`).

    The date arrays are bounded by the calendar and partially aggregated before the shuffle. A key containing a null
    counts as new.
    """
    series_cols = [name for name in incoming_df.columns if name != date_col]
    has_null_date = bool_or(isnull(date_col)).alias("undated")
    incoming_dates_df = incoming_df.groupBy(*series_cols).agg(
        collect_set(date_col).alias("offered"), has_null_date
    )
    existing_dates_df = existing_df.groupBy(*series_cols).agg(
        collect_list(date_col).alias("stored")
    )
    all_dates_exist = array_size("repeated").eqNullSafe(array_size("offered"))
    return (
        incoming_dates_df.join(existing_dates_df, series_cols, "left")
        .withColumn("repeated", array_intersect("stored", "offered"))
        .select(
            *series_cols,
            "repeated",
            (col("undated") | ~all_dates_exist).alias("has_new"),
        )
    )


class Table:
    """A keyed table at one location. Opening it creates it if absent and never modifies existing rows.

    `buckets` applies to a new table only; `compact` changes the bucket count of an existing one.

    A merge first scans its input to determine which stored buckets to read. If the input is expensive to compute,
    pass a cheaper `scope` DataFrame for this pruning step. It must cover every input row: by its key for an insert,
    and by its `bucket_by` columns for an upsert.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        spec: TableSpec,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self.folder = Folder(spark, location)
        self._declare_columns()
        if not self._writes():
            create_dir = self._next_folder(
                "create", buckets or spark.sparkContext.defaultParallelism
            )
            self.folder.write_text(f"{create_dir}/_SUCCESS", "")

    @property
    def buckets(self) -> int:
        """The current number of buckets."""
        return self._writes()[-1].buckets

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not change the result."""
        return self._scan(self._current_paths(self._writes()))

    def lookup(self, *values: Column) -> DataFrame:
        """Return the rows whose `bucket_by` columns equal the literal `values`, scanning only their bucket."""
        lookup_values = dict(zip(self.spec.bucket_by, values, strict=True))
        df = self.read_around(
            self.spark.range(0, 1, numPartitions=1).withColumns(lookup_values)
        )
        for name, value in lookup_values.items():
            df = df.filter(col(name) == value)
        return df

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the partitions that `df` maps to, or whole buckets if `df` has only the `bucket_by` columns."""
        return self._read_near(df, self._writes())

    def append(
        self, df: DataFrame, label: str | None = None, split_by: Column | None = None
    ) -> DataFrame:
        """Append rows whose keys are known to be new, and return them as written.

        If `split_by` is given, each of its values is written to separate files.
        """
        return self._scan(
            [self._write(df, "append", self._writes(), label=label, split_by=split_by)]
        )

    def insert_absent(
        self,
        df: DataFrame,
        label: str | None = None,
        scope: DataFrame | None = None,
        by_dates: str | None = None,
    ) -> DataFrame:
        """Insert the rows of `df` whose key is not stored, and return them as written. Keys in `df` must be unique.

        Reusing the `label` of a committed write is a no-op that returns the rows that write inserted.

        If the input mostly duplicates stored series, pass the key's date column as `by_dates`. Dates are then compared
        per series first: only overlapping keys enter the anti join, and `df` is not shuffled if it has no new keys.
        """
        key_cols = list(self.spec.key)
        commits = self._writes()
        range_cols = [
            name
            for name in key_cols
            if isinstance(self.spec.schema[name].dataType, (DateType, LongType))
        ]
        scope = df if scope is None else scope
        existing_keys_df = self._read_near(scope, commits, ranges=range_cols).select(
            key_cols
        )
        if by_dates and commits[-1].kind != "create":
            overlap_df = checkpoint_dataframe(
                _find_key_overlap(scope.select(key_cols), existing_keys_df, by_dates)
            )
            existing_keys_df = overlap_df.withColumn(
                by_dates, explode("repeated")
            ).select(key_cols)
            if overlap_df.filter("has_new").isEmpty():
                df = df.limit(0)
        return self._scan(
            [
                self._write(
                    df.join(existing_keys_df, key_cols, "left_anti"),
                    "append",
                    commits,
                    label=label,
                )
            ]
        )

    def upsert(self, df: DataFrame, scope: DataFrame | None = None) -> DataFrame:
        """Upsert `df`, replacing matched rows in full, and return its rows as written. Keys must be unique.

        Replaced rows are dropped using the sort that the write already requires, avoiding a join or an extra sort.
        """
        commits = self._writes()
        buckets = commits[-1].buckets
        incoming_df = self.clustered(df.to(self.spec.schema), buckets).withColumn(
            _UPSERTED, lit(True)
        )
        existing_df = self.clustered(
            self._read_near(df if scope is None else scope, commits), buckets
        )
        combined_df = incoming_df.unionByName(
            existing_df.withColumn(_UPSERTED, lit(False))
        )
        flagged_schema = build_schema(self.spec.schema, **{_UPSERTED: BooleanType()})
        commit_dir = self._write(
            combined_df,
            "rewrite",
            commits,
            schema=flagged_schema,
            first_by=desc(_UPSERTED),
        )
        return (
            self._scan([commit_dir], flagged_schema).filter(_UPSERTED).drop(_UPSERTED)
        )

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        label: str | None = None,
    ) -> None:
        """Merge `df` into the table, using `combine` to reduce the union of incoming and existing rows.

        `combine` must return at least one row for every table partition it receives. Pass a `label` if replaying the
        same rows would double-count them: reusing the label of a committed write is a no-op.
        """
        commits = self._writes()
        combined_df = self._read_near(df, commits).unionByName(df.to(self.spec.schema))
        self._write(combine(combined_df), "rewrite", commits, label=label)

    def replace(self, df: DataFrame) -> None:
        """Replace the entire contents of the table with `df`."""
        self._write(df, "base", self._writes())

    def compact(self, buckets: int | None = None) -> None:
        """Rewrite the table as one sorted file per partition, optionally with a new bucket count."""
        commits = self._writes()
        self._write(
            self._scan(self._current_paths(commits)), "base", commits, buckets=buckets
        )

    def clustered(self, df: DataFrame, buckets: int | None = None) -> DataFrame:
        """Repartition `df` into one Spark partition per bucket. Downstream windows and the write reuse this shuffle."""
        return df.repartition(buckets or self.buckets, *self.spec.bucket_by)

    def superseded(self) -> list[str]:
        """Return the committed directories that new reads no longer use."""
        commits = self._writes()
        active_paths = set(self._current_paths(commits))
        candidate_commits = [
            commit for commit in commits if commit.folder not in active_paths
        ]
        candidate_paths = [
            path for commit in candidate_commits for path in self._held(commit).values()
        ]
        return [
            self.folder.path(path)
            for path in candidate_paths
            if path not in active_paths
        ]

    def _declare_columns(self) -> None:
        expected_schema = self.spec.schema.simpleString()
        if self.spec.quarters_of:
            expected_schema += f" by quarter of {self.spec.quarters_of}"
        if not self.folder.exists(_SCHEMA_FILE):
            self.folder.write_text(_SCHEMA_FILE, expected_schema)
        elif (stored_schema := self.folder.read_text(_SCHEMA_FILE)) != expected_schema:
            raise ValueError(
                f"{self.folder.location} holds {stored_schema}, not {expected_schema}"
            )

    def _writes(self) -> list[_Write]:
        matches = (
            _WRITE_FOLDER_PATTERN.fullmatch(marker.split("/")[0])
            for marker in self.folder.glob("*/_SUCCESS")
        )
        return [
            _Write(match[0], match[1], int(match[2]), match[3])
            for match in matches
            if match
        ]

    def _next_folder(self, kind: str, buckets: int, label: str | None = None) -> str:
        versions = [
            int(name[:10])
            for name in self.folder.glob("*")
            if _WRITE_FOLDER_PATTERN.fullmatch(name)
        ]
        commit_dir = f"{max(versions, default=-1) + 1:010d}-{kind}-{buckets}" + (
            f"-{label}" if label else ""
        )
        if not _WRITE_FOLDER_PATTERN.fullmatch(commit_dir):
            raise ValueError(
                f"a label may hold only letters, digits, hyphens and underscores: {label!r}"
            )
        return commit_dir

    def _held(self, commit: _Write) -> dict[tuple[int, ...], str]:
        """Return a commit's partition directories, keyed by bucket and, where applicable, period."""
        paths = self.folder.glob(
            f"{commit.folder}/bucket=*" + ("/period=*" if self.spec.quarters_of else "")
        )
        return {
            tuple(int(name.partition("=")[2]) for name in path.split("/")[1:]): path
            for path in paths
        }

    def _current_paths(
        self, commits: list[_Write], targets: set[tuple[int, ...]] | None = None
    ) -> list[str]:
        """Return the active directories as of `commits` for the partitions or buckets in `targets` (default: all).

        Commits are listed newest first, stopping once a rewrite has been found for every target partition.
        """
        rewritten, paths = set(), []
        for commit in reversed(commits):
            if commit.kind == "create" or targets is not None and targets <= rewritten:
                break
            read_all = targets is None and not rewritten
            partition_dirs = (
                {} if read_all and commit.kind != "rewrite" else self._held(commit)
            )
            active = (key for key in partition_dirs if key not in rewritten)
            selected = [
                partition_dirs[key]
                for key in active
                if targets is None or key in targets or key[:1] in targets
            ]
            paths += (
                [commit.folder]
                if read_all or len(selected) == len(partition_dirs) > 0
                else selected
            )
            if commit.kind == "rewrite":
                rewritten |= partition_dirs.keys()
            elif commit.kind == "base":
                break
        return paths

    def _read_near(
        self, df: DataFrame, commits: list[_Write], ranges: Sequence[str] = ()
    ) -> DataFrame:
        """Read only the partitions that `df` maps to, filtered to its min/max bounds on each `ranges` column."""
        latest_commit = commits[-1]
        if latest_commit.kind == "create":
            return self._scan([])
        bound_exprs = [array(F.min(name), F.max(name)) for name in ranges]
        partition_key = struct(*self._parts(df, latest_commit.buckets).values())
        affected_partitions, *bounds = df.agg(
            collect_set(partition_key), *bound_exprs
        ).first()
        existing_df = self._scan(
            self._current_paths(commits, set(map(tuple, affected_partitions)))
        )
        for name, (low, high) in zip(ranges, bounds):
            existing_df = existing_df.filter(col(name).between(low, high))
        return existing_df

    def _scan(
        self, paths: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        reader = self.spark.read.schema(schema or self.spec.schema).option(
            "recursiveFileLookup", True
        )
        df = reader.parquet(*map(self.folder.path, paths))
        # An explicit limit(0) lets the optimizer eliminate joins and unions with an empty table.
        return df if paths else df.limit(0)

    def _bucket(self, buckets: int) -> Column:
        """Return the bucket ID, using the same hash as `repartition` so that each task writes exactly one bucket."""
        bucket_cols = (
            col(name).cast(self.spec.schema[name].dataType)
            for name in self.spec.bucket_by
        )
        return pmod(F.hash(*bucket_cols), lit(buckets))

    def _parts(self, df: DataFrame, buckets: int) -> dict[str, Column]:
        """Return the partition column expressions that can be derived from the columns of `df`."""
        partition_cols = {"bucket": self._bucket(buckets)}
        date_col = self.spec.quarters_of
        if date_col in df.columns:
            partition_cols["period"] = coalesce(
                10 * year(date_col) + quarter(date_col), lit(0)
            )
        return partition_cols

    def _file_options(self) -> dict[str, str]:
        """Return writer options. On sorted rows, delta encoding takes half the space of dictionary encoding."""
        delta_cols = [
            field.name
            for field in self.spec.schema
            if isinstance(field.dataType, _DELTA_ENCODED_TYPES)
        ]
        return {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            "parquet.writer.version": "v2",
            **{f"parquet.enable.dictionary#{name}": "false" for name in delta_cols},
        }

    def _write(
        self,
        df: DataFrame,
        kind: str,
        commits: list[_Write],
        *,
        label: str | None = None,
        buckets: int | None = None,
        split_by: Column | None = None,
        schema: StructType | None = None,
        first_by: Column | None = None,
    ) -> str:
        """Write and commit `df`, which was derived from the table as of `commits`, and return the commit directory.

        With `first_by`, deduplicate by key, keeping the first row in that order.
        """
        for commit in commits:
            if label is not None and commit.label == label:
                return commit.folder
        buckets = buckets or commits[-1].buckets
        commit_dir = self._next_folder(kind, buckets, label)
        df, partition_cols = df.to(schema or self.spec.schema), self._parts(df, buckets)
        if split_by is None:
            df = self.clustered(df, buckets)
        else:
            partition_cols["part"] = split_by
            df = df.repartition(
                max(buckets, self.spark.sparkContext.defaultParallelism),
                *partition_cols.values(),
            )
        df = df.withColumns(partition_cols)
        sort_cols = [*partition_cols, *self.spec.key]
        if first_by is not None:
            precedence = row_number().over(
                Window.partitionBy(*sort_cols).orderBy(first_by)
            )
            df = (
                df.withColumn("precedence", precedence)
                .filter("precedence = 1")
                .drop("precedence")
            )
        writer = df.sortWithinPartitions(*sort_cols).write.options(
            **self._file_options()
        )
        writer.partitionBy(*partition_cols).parquet(self.folder.path(commit_dir))
        if self._writes() != commits:
            raise ConcurrentWriteError(
                f"another writer changed {self.folder.location} while {commit_dir} was being written"
            )
        self.folder.write_text(f"{commit_dir}/_SUCCESS", "")
        return commit_dir
