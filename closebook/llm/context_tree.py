"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995), with one aggregation per tree level.

Each byte is modelled as eight binary decisions. Each decision has a node for every context of 0 to `depth` preceding
bytes, with a Krichevsky-Trofimov (KT) estimate from its zero and one counts. A node's weighted probability is the
average of its own estimate and the product of its children's, which gives a mixture over all prunings of the tree.

A *gram* packs a context and the following byte into one integer, with the oldest byte most significant. A *node* is
a gram whose last byte is replaced by a leading 1 bit and the bits decided so far. Dropping the most significant byte
gives a node's parent.
"""

import math
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    exp,
    explode,
    getbit,
    greatest,
    lit,
    log,
    log10,
    log1p,
    sequence,
    when,
)

from closebook.llm.frames import materialise

MAX_DEPTH = 6


def gram_probabilities(grams: DataFrame, depth: int) -> DataFrame:
    """Compute the `log10` probability of each distinct `gram`'s last byte from the training counts in `trained`.

    Grams with a training count of zero are also scored and do not affect other probabilities. A node has at most
    256 children, so none of the aggregations or joins here can have a hot key.
    """
    bit_position = col("bit_place")
    byte = col("gram") % 256
    decisions = grams.withColumn("bit_place", explode(sequence(lit(0), lit(7)))).select(
        "gram",
        "trained",
        (
            col("gram")
            - byte
            + call_function("shiftright", byte + 256, bit_position + 1)
        ).alias("node"),
        getbit(byte, bit_position).alias("bit"),
    )
    ones = col("trained") * col("bit")
    leaves = decisions.groupBy("node").agg(
        F.sum(col("trained") - ones).alias("zeros"), F.sum(ones).alias("ones")
    )
    levels = [
        materialise(
            leaves.withColumns({"weighted": _log_kt_estimate(), "own": lit(1.0)}),
            "tree-level",
        )
    ]
    for level in reversed(range(depth)):
        levels.insert(
            0, materialise(_aggregate_to_parents(levels[0], level), "tree-level")
        )

    predictions = _mix_predictions(
        levels[0].withColumns({"zero": lit(0.0), "one": lit(0.0), "rest": lit(1.0)})
    )
    for level, children in enumerate(levels[1:]):
        parents = predictions.withColumnRenamed("node", "parent")
        predictions = _mix_predictions(
            children.withColumn("parent", _ancestor(level)).join(parents, "parent")
        )
    bit_probability = when(col("bit") == 1, col("one")).otherwise(col("zero"))
    return (
        decisions.join(predictions, "node")
        .groupBy("gram")
        .agg(F.sum(log10(bit_probability)).alias("log10"))
    )


def _ancestor(level: int) -> Column:
    return col("node") % (1 << 8 * (level + 1))


def _aggregate_to_parents(children: DataFrame, level: int) -> DataFrame:
    """Compute each parent's bit counts, log `weighted` probability and the mixture weight of its `own` estimate."""
    parents = children.groupBy(_ancestor(level).alias("node")).agg(
        F.sum("zeros").alias("zeros"),
        F.sum("ones").alias("ones"),
        F.sum("weighted").alias("split"),
    )
    log_kt, log_split = col("whole"), col("split")
    log_weighted = (
        greatest(log_kt, log_split)
        + log1p(exp(-F.abs(log_kt - log_split)))
        - math.log(2)
    )
    return parents.withColumn("whole", _log_kt_estimate()).select(
        "node",
        "zeros",
        "ones",
        log_weighted.alias("weighted"),
        (1 / (1 + exp(log_split - log_kt))).alias("own"),
    )


def _mix_predictions(nodes: DataFrame) -> DataFrame:
    """Add each node's contribution to the `zero` and `one` probabilities; `rest` is the weight left for children."""
    scale = col("rest") * col("own") / (col("zeros") + col("ones") + 1)
    return nodes.select(
        "node",
        (col("zero") + scale * (col("zeros") + 0.5)).alias("zero"),
        (col("one") + scale * (col("ones") + 0.5)).alias("one"),
        (col("rest") * (1 - col("own"))).alias("rest"),
    )


def _log_kt_estimate() -> Column:
    """Return the natural log of a sequence's Krichevsky-Trofimov probability from its `zeros` and `ones` counts."""
    zeros, ones = col("zeros"), col("ones")
    log_prob = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - math.log(math.pi)
    )
    return when(zeros + ones > 0, log_prob).otherwise(0.0)


def _log_gamma(value: Column) -> Column:
    """Approximate log-gamma with Stirling's series, shifting the argument by 8 for accuracy to nine decimal places."""
    shifted = value + 8
    series = (
        1 / 12 - (1 / 360 - 1 / (1260 * shifted * shifted)) / (shifted * shifted)
    ) / shifted
    rising_factorial = reduce(mul, (value + i for i in range(8)))
    return (
        (shifted - 0.5) * log(shifted)
        - shifted
        + math.log(2 * math.pi) / 2
        + series
        - log(rising_factorial)
    )
