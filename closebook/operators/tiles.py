"""Pairwise comparison of return series without materializing a row per pair.

This is a blocked matrix product. Symbols are partitioned into blocks of bounded size. Each pair of blocks to compare
forms a *tile*, which one task multiplies, emitting only the matching pairs. Each block is serialized into a single
row in shared storage and read from there for its tiles, which avoids shuffling every series once per tile.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, when

from closebook.functions.numbers import divide_truncated
from closebook.operators.matrices import decode_bitmaps, build_return_matrix, to_bitmaps
from closebook.operators.ordering import with_position
from closebook.sources.scratch import checkpoint_dataframe

_BLOCK_ENTRIES = 1_500_000
_BLOCKS_PER_PARTITION = 3
_MIN_BLOCK_SIZE = 600
_STRIPE_SYMBOLS = 256


@dataclass(frozen=True)
class Tile:
    """The return series of two blocks, sorted by symbol.

    `left` and `right` hold each block's row indices and are equal for a diagonal tile. `details` holds the remaining
    input columns.
    """

    symbols: pa.ChunkedArray
    returns: np.ndarray
    present: np.ndarray
    left: np.ndarray
    right: np.ndarray
    diagonal: bool
    details: pa.Table | None = None

    def stripes(self) -> Iterator[tuple[np.ndarray, slice, np.ndarray | bool]]:
        """Yield bounded chunks that cover each pair once, as (row indices, slice of `right`, pair mask)."""
        for start in range(0, len(self.left), _STRIPE_SYMBOLS):
            row_indices = self.left[start : start + _STRIPE_SYMBOLS]
            if self.diagonal:
                yield row_indices, slice(start, None), row_indices[
                    :, None
                ] < self.right[start:]
            else:
                yield row_indices, slice(None), True


def block_size(num_symbols: int, num_days: int, num_cores: int) -> int:
    """Return the number of symbols per block.

    Favors large blocks, since each is read once for every other block, while leaving enough tiles to use every core.
    """
    target_size = max(
        _MIN_BLOCK_SIZE, math.ceil(num_symbols / math.sqrt(4 * num_cores))
    )
    return max(1, min(target_size, _BLOCK_ENTRIES // max(num_days, 1)))


def assign_blocks(
    df: DataFrame, order_by: Sequence[Column | str], symbols_per_block: int
) -> DataFrame:
    """Add a zero-based `block` ID that increments every `symbols_per_block` rows, ordered by `order_by`."""
    block_id = divide_truncated(col("position") - 1, symbols_per_block)
    return with_position(df, order_by).select(*df.columns, block_id.alias("block"))


def compare_in_tiles(
    series: DataFrame,
    num_blocks: int,
    days: np.ndarray,
    get_candidate_blocks: Callable[[pa.Table], np.ndarray],
    compare: Callable[[Tile], Iterable[pa.Table]],
    schema: str,
) -> DataFrame:
    """Apply `compare` once to each pair of blocks where `get_candidate_blocks` for either one includes the other.

    Each series must have a `block` ID below `num_blocks`, and `days` must list all their days in ascending order.
    """

    def pack_block(table: pa.Table) -> pa.Table:
        block_ids = pa.array([get_candidate_blocks(table)], pa.list_(pa.int64()))
        return pa.table(
            {
                "block": table["block"][:1],
                "partners": block_ids,
                "packed": [_serialize_block(table, days)],
            }
        )

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(*batch.columns):
                for matches in compare(
                    _deserialize_tile(
                        [block.as_buffer() for block in pair if block.is_valid]
                    )
                ):
                    yield from matches.to_batches()

    target_partitions = math.ceil(
        math.sqrt(4 * series.sparkSession.sparkContext.defaultParallelism)
    )
    num_partitions = max(
        1,
        min(num_blocks, target_partitions),
        math.ceil(num_blocks / _BLOCKS_PER_PARTITION),
    )
    packed_blocks = checkpoint_dataframe(
        series.repartitionById(num_partitions, col("block").cast("int"))
        .groupBy(col("block").cast("int").alias("number"))
        .applyInArrow(pack_block, "block bigint, partners array<bigint>, packed binary")
    )
    low = col("low.block")
    high = col("high.block")
    join_condition = (low <= high) & (
        array_contains("low.partners", high) | array_contains("high.partners", low)
    )
    return (
        packed_blocks.alias("low")
        .join(packed_blocks.alias("high").hint("shuffle_replicate_nl"), join_condition)
        .select("low.packed", when(low < high, col("high.packed")).alias("other"))
        .mapInArrow(compare_blocks, schema)
    )


def _serialize_block(table: pa.Table, days: np.ndarray) -> bytes:
    """Serialize a block as an Arrow IPC stream, with each series' days as a bitmap and its returns in date order."""
    returns, present = build_return_matrix(table, days)
    ordered_returns = pa.ListArray.from_arrays(
        np.append(0, present.sum(axis=1).cumsum()), returns[present]
    )
    block = table.drop_columns(["days", "returns"])
    block = block.append_column("days", to_bitmaps(present)).append_column(
        "returns", ordered_returns
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, block.schema) as stream:
        stream.write_table(block)
    return sink.getvalue().to_pybytes()


def _deserialize_tile(buffers: Sequence[pa.Buffer]) -> Tile:
    """Build a tile from two serialized blocks, or a diagonal tile from one, dropping days with no data."""
    blocks = [pa.ipc.open_stream(buffer).read_all() for buffer in buffers]
    table = pa.concat_tables(blocks)
    is_diagonal = len(blocks) == 1
    sort_indices = np.asarray(pc.sort_indices(table["symbol"]))
    table = table.take(sort_indices)
    left_mask = sort_indices < len(blocks[0])
    present = decode_bitmaps(table["days"])
    present = present.compress(present.any(axis=0), axis=1)
    returns = np.zeros(present.shape)
    returns[present] = np.asarray(pc.list_flatten(table["returns"]))
    left = np.flatnonzero(left_mask)
    right = np.flatnonzero(left_mask if is_diagonal else ~left_mask)
    return Tile(
        table["symbol"],
        returns,
        present,
        left,
        right,
        is_diagonal,
        table.drop_columns(["days", "returns"]),
    )
