"""Schemas and constraints for the raw and mart tables."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit
from pyspark.sql.types import DataType, DecimalType, StructType

from barmill.functions.numbers import overflows, to_decimal, to_long
from barmill.schemas import KEY, MAX_TICKER_LENGTH, STOCK_METRICS, STOCK_PRICES

# A constraint is identified by (column name, violation type).
Constraint = tuple[str, str]
DUPLICATE_KEY: Constraint = ("date, ticker", "repeated")
TICKER_TOO_LONG: Constraint = ("ticker", "too_long")


class ConstraintError(ValueError):
    """Raised when an entire load is rejected. ``counts`` maps violated constraints to row counts."""

    def __init__(self, table: str, counts: Mapping[Constraint, int]) -> None:
        self.table = table
        self.counts = dict(counts)
        details = "; ".join(
            f"{column}: {n} {reason}" for (column, reason), n in counts.items()
        )
        super().__init__(f"{table} refused the load ({details})")


@dataclass(frozen=True)
class TableSpec:
    """Defines a table with a unique (date, ticker) key, surrogate id and last-write timestamp."""

    layer: str
    table: str
    schema: StructType
    stamp: str

    @property
    def name(self) -> str:
        """The qualified table name, ``layer.table``."""
        return f"{self.layer}.{self.table}"

    @property
    def values(self) -> list[str]:
        """The value columns that an upsert overwrites."""
        return [
            name for name in self.schema.names if name not in ("id", *KEY, self.stamp)
        ]

    def violations(self, df: DataFrame | None = None) -> dict[Constraint, Column]:
        """Map each constraint to a condition that is true for violating rows and never null.

        Columns that already have their target type in ``df`` cannot overflow and are not read.
        """
        ticker_length = coalesce(length("ticker"), lit(0))
        return {
            **{(name, "null"): col(name).isNull() for name in KEY},
            TICKER_TOO_LONG: ticker_length > MAX_TICKER_LENGTH,
            **{
                (name, "overflow"): overflows(name, dtype)
                for name, dtype in self._unconverted(df).items()
                if isinstance(dtype, DecimalType)
            },
        }

    def is_unstorable(self) -> Column:
        """Return a condition that is true if a row violates any constraint. Never null."""
        return reduce(or_, self.violations().values())

    def refuse(
        self, counts: Mapping[Constraint, int], ignore: Collection[Constraint] = ()
    ) -> None:
        """Raise ``ConstraintError`` if any constraint not in ``ignore`` has violations."""
        violated = {
            name: count
            for name, count in counts.items()
            if count and name not in ignore
        }
        if violated:
            raise ConstraintError(self.name, violated)

    def with_stored_values(self, df: DataFrame) -> DataFrame:
        """Round and cast value columns to their target types. Values that don't fit become null."""
        return df.withColumns(
            {
                name: (
                    to_decimal(name, dtype)
                    if isinstance(dtype, DecimalType)
                    else to_long(name)
                )
                for name, dtype in self._unconverted(df).items()
            }
        )

    def _unconverted(self, df: DataFrame | None) -> dict[str, DataType]:
        """Map value columns to their target types, omitting those that already match in ``df``."""
        target_types = {name: self.schema[name].dataType for name in self.values}
        return {
            n: t
            for n, t in target_types.items()
            if df is None or df.schema[n].dataType != t
        }


RAW = TableSpec("raw", "stock_prices", STOCK_PRICES, stamp="ingested_at")
MART = TableSpec("mart", "stock_metrics", STOCK_METRICS, stamp="processed_at")
