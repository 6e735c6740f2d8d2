"""Entry points that run the storage jobs on the input tables in a data directory.

Jobs that write take a ``root`` or ``output`` path, which defaults to a new directory in shared
temporary storage.
"""

from contextlib import nullcontext
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.functions.dates import utc_timestamp_literal
from barmill.indicators.metrics import compute_metrics
from barmill.schemas import BAR_COLUMNS, KEY, METRIC_COLUMNS
from barmill.session import new_temp_path
from barmill.sources.tables import read_table, read_tables, table_path
from barmill.storage.dataset import Dataset
from barmill.warehouse.layers import Warehouse
from barmill.warehouse.specs import MART, RAW


def init_warehouse(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Create the tables, copy in the stored prices, reinitialise and return column statistics."""
    warehouse = Warehouse.open(
        spark, root, raw_from=table_path(data_dir, "stock_prices")
    )
    warehouse.raw.settle(copy_adopted=True)
    warehouse.initialise()
    return warehouse.describe()
