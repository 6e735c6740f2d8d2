"""Read and write bars and metrics as JSON records, the interchange format used with other jobs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    explode,
    expr,
    forall,
    from_json,
    get,
    json_object_keys,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sha2,
    size,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType, StructType, VariantType

from barmill.functions.dates import epoch_millis_to_date, parse_iso_date
from barmill.functions.frames import preceding_window
from barmill.functions.numbers import (
    INTERMEDIATE_DECIMALS,
    finite_or_null,
    round_half_up,
    to_long,
)
from barmill.functions.text import first_matching_label
from barmill.schemas import BAR_COLUMNS, PRICES, struct_of
from barmill.sources.tables import repartition_if_few_files
from barmill.storage.dataset import Dataset

# Variants preserve each value's JSON type and distinguish a null value from a missing key.
_RECORDS = ArrayType(struct_of(**dict.fromkeys(BAR_COLUMNS, VariantType())))
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The parser fails on numbers of 1,000 characters. To find them, payloads are tokenized into
# strings, runs of numeric characters, and the text in between.
_LONG_NUMBER = r"\A(?=.{500})-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?\z"
_TOKEN = r'(?s)"(?:[^"\\]++|\\.)*+"?|[-+.\deE]++|[^-+.\deE"]++'

# Spark pads part-file numbers to five digits; beyond that, file name order differs from row order.
MAX_SORTED_FILES = 100_000


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``.json`` file in a directory as a batch, using its path as the ``batch_id``."""
    files = spark.read.text(path, wholetext=True, pathGlobFilter="*.json")
    return files.selectExpr("_metadata.file_path AS batch_id", "value AS payload")


def parse_payloads(batches: DataFrame) -> DataFrame:
    """Parse payloads into one row per ``batch_id``, with ``has_payload`` and ``records``.

    ``records`` is null unless the entire payload is a JSON array of objects. Rows with the same
    ``batch_id`` are treated as duplicates.
    """
    payload = col("payload")
    fallback = when(
        payload.rlike(r"\d{300}"), _parse_records(_shorten_long_numbers(payload))
    )
    deduplicated = repartition_if_few_files(batches, "batch_id").dropDuplicates(
        ["batch_id"]
    )
    # Spark does not push filters through a generator, so each payload is parsed only once.
    return deduplicated.select(
        "batch_id",
        coalesce(payload != "", lit(False)).alias("has_payload"),
        explode(array(coalesce(_parse_records(payload), fallback))).alias("records"),
    )


def _parse_records(text: Column) -> Column:
    """Parse all of ``text`` as a JSON array of objects, returning null if it is anything else.

    Spark's parser ignores content after the first value, so the text is wrapped in an outer array
    that must end with a sentinel. The sentinel is the payload's hash, so a payload cannot forge it.
    """
    sentinel = sha2("payload", 256)
    wrapped = concat(lit("["), text, lit(',[{"ticker":"'), sentinel, lit('"}]]'))

    def unwrap(parsed: Column) -> Column:
        records = get(parsed, 0)
        trailer = get(get(parsed, 1), 0)["ticker"]
        is_complete = (size(parsed) == 2) & (trailer.try_cast("string") == sentinel)
        return when(
            is_complete & forall(records, lambda record: record.isNotNull()), records
        )

    return transform(
        array(from_json(wrapped, ArrayType(_RECORDS), _STRICT_JSON)), unwrap
    )[0]


def _shorten_long_numbers(text: Column) -> Column:
    """Replace each very long number in ``text`` with the nearest double, or null on overflow."""

    def shorten(token: Column) -> Column:
        nearest_double = regexp_replace(
            token.cast("double").cast("string"), "-?Infinity", "null"
        )
        return when(token.rlike(_LONG_NUMBER), nearest_double).otherwise(token)

    return array_join(transform(regexp_extract_all(text, lit(_TOKEN), 0), shorten), "")


def validate_payloads(parsed: DataFrame) -> DataFrame:
    """Check that each payload is present, well-formed, non-empty and has all eight columns."""

    def is_missing(name: str) -> Column:
        return ~exists("records", lambda record: record[name].isNotNull())

    count = array_size("records")
    first_missing = when(
        count > 0,
        first_matching_label({name: is_missing(name) for name in BAR_COLUMNS}),
    )
    verdict = first_matching_label(
        {
            "no_payload": ~col("has_payload"),
            "unreadable": count.isNull(),
            "empty": count == 0,
            "missing_column": col("first_missing").isNotNull(),
            "passed": lit(True),
        }
    )
    return parsed.withColumn("first_missing", first_missing).select(
        "batch_id",
        verdict.alias("verdict"),
        "first_missing",
        count.cast("long").alias("record_count"),
    )


def extract_bars(parsed: DataFrame, **extra_cols: Column) -> DataFrame:
    """Explode parsed payloads into typed bars with ``batch_id`` and a 1-based ``record_no``.

    Dates are ISO strings or integer epoch milliseconds. A value of the wrong JSON type, such as a
    quoted number, nulls only that field. ``extra_cols`` are computed from the payload's row; if
    any are given, a payload without records yields one row with a null ``record_no``.
    """

    def get_field(name: str, json_type: str) -> Column:
        value = f"record.{name}"
        type_matches = f"schema_of_variant({value}) = '{json_type}'"
        return expr(f"CASE WHEN {type_matches} THEN cast({value} AS {json_type}) END")

    def to_json_sql(name: str) -> str:
        """Return SQL for a field's JSON text. Strings stay quoted, so they fail numeric casts."""
        return f"to_json(record.{name})"

    bar_date = coalesce(
        parse_iso_date(get_field("date", "STRING")),
        epoch_millis_to_date(get_field("date", "BIGINT")),
    )
    records = (posexplode_outer if extra_cols else posexplode)("records").alias(
        "index", "record"
    )
    exploded = parsed.withColumns(extra_cols).select("batch_id", *extra_cols, records)
    return exploded.select(
        "batch_id",
        *extra_cols,
        (col("index") + 1).alias("record_no"),
        bar_date.alias("date"),
        get_field("ticker", "STRING").alias("ticker"),
        *(
            finite_or_null(f"try_cast({to_json_sql(name)} AS double)").alias(name)
            for name in PRICES
        ),
        to_long(to_json_sql("volume")).alias("volume"),
    )


class JsonLinesExport:
    """A JSON Lines export with ISO dates and every key present in every record.

    Each write atomically replaces the previous one, so consumers never see partial output.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._dataset = Dataset(spark, path, "json", {"ignoreNullFields": "false"})

    @property
    def current(self) -> str:
        """The output directory of the latest write."""
        (folder,) = self._dataset.folders()
        return folder

    def write(
        self, df: DataFrame, decimals: int | None = INTERMEDIATE_DECIMALS
    ) -> None:
        """Export ``df``. JSON cannot represent NaN or infinity, so they are written as null."""
        doubles = {
            f.name: f"`{f.name}`" for f in df.schema if f.dataType == DoubleType()
        }
        if decimals is not None:
            df = df.withColumns(
                {n: round_half_up(sql, decimals) for n, sql in doubles.items()}
            )
        self._dataset.replace(
            df.withColumns({n: finite_or_null(sql) for n, sql in doubles.items()})
        )

    def read(self, schema: StructType) -> DataFrame:
        """Read the records, adding ``record_keys``: each record's JSON keys in written order."""
        lines = self._spark.read.text(self.current).select(
            from_json("value", schema, {"mode": "FAILFAST"}).alias("record"),
            array_join(json_object_keys("value"), ",").alias("record_keys"),
        )
        return lines.select("record.*", "record_keys")

    def read_numbered(self, schema: StructType) -> DataFrame:
        """Read the records, adding a global ``row_no`` ordered by file name and then by line.

        Rows are numbered within each input split. Only the per-split row counts, roughly one row
        per 128 MB, are shuffled to a single task to compute the offsets.
        """
        split_key = ["file_name", "file_block_start"]
        metadata_cols = [f"_metadata.{name}" for name in split_key]
        offsets = (
            self._spark.read.text(self.current)
            .select(*metadata_cols)
            .groupBy(*split_key)
            .count()
            .select(
                *split_key,
                F.sum("count")
                .over(preceding_window(Window.orderBy(*split_key)))
                .alias("offset"),
            )
        )
        records = self._spark.read.json(self.current, schema, mode="FAILFAST").select(
            "*", *metadata_cols, monotonically_increasing_id().alias("read_order")
        )
        line_no = row_number().over(
            Window.partitionBy(*split_key).orderBy("read_order")
        )
        row_no = col("line_no") + coalesce("offset", lit(0))
        numbered = records.withColumn("line_no", line_no).join(offsets, split_key)
        return numbered.select(row_no.alias("row_no"), *schema.names)


def repartition_by_ticker_range(df: DataFrame) -> DataFrame:
    """Range-partition ``df`` by ticker for a sorted export.

    Per-ticker windows reuse this partitioning, so one shuffle covers both the windows and the
    output file order.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if shuffle_partitions > MAX_SORTED_FILES:
        return df.repartitionByRange(MAX_SORTED_FILES, "ticker")
    return df.repartitionByRange("ticker")
