"""Read queries served from the warehouse. A paginated read scans only the requested symbol's bucket."""

from pyspark.sql import DataFrame

from closebook.operators import reads
from closebook.operators.universe import get_stored_symbols
from closebook.plans.warehouse import Warehouse


def read_symbols(warehouse: Warehouse) -> DataFrame:
    """Return the symbols that have bars, with their `position` in code point order."""
    return get_stored_symbols(warehouse.raw.read())


def read_raw_page(
    warehouse: Warehouse, request: reads.PageRequest, require_rows: bool = False
) -> DataFrame:
    """Read a page of stored bars. With `require_rows`, an unknown symbol or empty page raises `NotFoundError`."""
    return reads.get_raw_page(
        warehouse.raw.lookup(request.stored_symbol), request, require_rows
    )


def read_metrics_page(
    warehouse: Warehouse, request: reads.PageRequest, require_rows: bool = False
) -> DataFrame:
    """Read a page of stored metrics. With `require_rows`, an unknown symbol or empty page raises `NotFoundError`."""
    return reads.get_metrics_page(
        warehouse.analytics.lookup(request.stored_symbol), request, require_rows
    )
