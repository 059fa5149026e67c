"""Predefined queries over a directory of input tables.

Each public function in these modules takes a SparkSession and the input directory, and returns a DataFrame. Queries
that write tables use a new location under `spark.checkpoint.dir` and never modify their inputs. Each module has a
companion `<module>_sql` with equivalent DuckDB SQL, which the tests use as the reference implementation.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from closebook.queries import market, models, payloads, reads, signals
