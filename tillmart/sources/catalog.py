"""Read and parse the product catalog CSV file: name, category, price and description."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.functions.records import extract_csv_field, is_csv_record
from tillmart.operators.sequences import with_row_numbers
from tillmart.operators.sizing import repartition_to_cores
from tillmart.sources.schemas import MAX_TEXT_LENGTH, PRICE, PRODUCTS

FIELDS = ("name", "category", "price", "description")

# Required price format: no sign, spaces or exponent, and at most two decimal places.
_PRICE_PATTERN = r"\A[0-9]{1,10}(\.[0-9]{1,2})?\z"


def read_catalog_text(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``line_no`` and ``line_text``, numbered in file name and line order."""
    lines = spark.read.text(path).select(
        F.col("value").alias("line_text"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("position"),
    )
    numbered = with_row_numbers(
        lines, ["file_path", "file_block_start", "position"], "line_no"
    )
    return numbered.select("line_no", "line_text")


def parse_catalog(lines: DataFrame) -> DataFrame:
    """Parse each line into a validation ``status`` and typed fields, which are null unless 'ok'.

    An invalid line gets the first status that applies: 'malformed' (invalid quoting or not four
    fields), 'bad_price' or 'too_long'. Values are not trimmed, and a header is treated as data.
    """
    text = F.col("line_text")
    fields = F.struct(
        *(extract_csv_field(text, n).alias(name) for n, name in enumerate(FIELDS, 1))
    )
    record = F.when(is_csv_record(text, len(FIELDS)), fields)
    # explode() stops Spark from inlining the parsing expression into every downstream filter.
    parsed = repartition_to_cores(lines, "line_no").withColumn(
        "record", F.explode(F.array(record))
    )

    raw_price = F.col("record.price")
    price = F.when(raw_price.rlike(_PRICE_PATTERN), raw_price.try_cast(PRICE))
    max_field_length = F.greatest(
        *(F.length(f"record.{name}") for name in PRODUCTS.short_text)
    )
    status = (
        F.when(F.col("record").isNull(), "malformed")
        .when(raw_price.isNotNull() & (price.isNull() | (price == 0)), "bad_price")
        .when(max_field_length > MAX_TEXT_LENGTH, "too_long")
        .otherwise("ok")
    )
    typed_cols = {
        name: price if name == "price" else F.col(f"record.{name}") for name in FIELDS
    }
    return parsed.withColumn("status", status).select(
        "line_no",
        "line_text",
        "status",
        *(
            F.when(F.col("status") == "ok", value).alias(name)
            for name, value in typed_cols.items()
        ),
    )


def select_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the line number and parsed fields of each valid line."""
    return parsed.filter(F.col("status") == "ok").select("line_no", *FIELDS)


def select_invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the line number, raw text and status of each invalid line."""
    return parsed.filter(F.col("status") != "ok").select(
        "line_no", "line_text", "status"
    )
