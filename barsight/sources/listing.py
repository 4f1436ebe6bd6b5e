"""The symbol listing: raw directory lines to the numbered listing table, and
the industry and sector of each listed symbol from vendor profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsight.operators.joins import global_row_number
from barsight.schemas import LISTING, LISTING_PASS_THROUGH, SYMBOL_DIRECTORY
from barsight.sources.vendor import latest_per_key

TRAILER_PREFIX = "File Creation Time:"
# Stored when a profile names no value for a field (industry, sector).
NOT_NAMED = "N/A"


def read_listing_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a pipe-delimited listing file with a header into the directory layout.

    The header names are replaced by the declared column names, and the text
    ``NA`` stays a symbol rather than becoming a missing value.
    """
    return spark.read.option("sep", "|").option("header", True).schema(SYMBOL_DIRECTORY).csv(path)


def listing_refresh(directory: DataFrame) -> DataFrame:
    """Listing rows: trimmed symbols without blank and trailer lines, numbered by symbol.

    One row per distinct symbol.  When a symbol repeats, the line with the most
    filled columns supplies the pass-through columns.  ``record_id`` counts from
    1 in code-point order of the symbol.
    """
    symbol = F.trim(F.col("symbol"))
    kept = directory.withColumn("symbol", symbol).where(
        F.col("symbol").isNotNull()
        & (F.col("symbol") != "")
        & ~F.col("symbol").startswith(TRAILER_PREFIX)
    )
    filled = sum(F.col(c).isNotNull().cast("int") for c in LISTING_PASS_THROUGH)
    one_per_symbol = latest_per_key(
        kept.withColumn("_filled", filled),
        ["symbol"],
        [F.col("_filled").desc(), *[F.col(c).asc_nulls_last() for c in LISTING_PASS_THROUGH]],
    ).drop("_filled")
    numbered = global_row_number(one_per_symbol, [F.col("symbol").asc()], "record_id")
    return numbered.select(F.col("record_id").cast("bigint"), *LISTING.fieldNames()[1:])


def profile_field(listing: DataFrame, profiles: DataFrame, field: str) -> DataFrame:
    """``symbol, <field>`` for every listed symbol from its latest profile.

    The field's text when the latest payload is a JSON object naming one,
    ``N/A`` when the object has none (absent, JSON null or anything but a string),
    and NULL when the symbol has no profile or its latest payload is not a valid
    JSON object.
    """
    latest = latest_per_key(
        profiles.select("symbol", "fetched_at", "run_id", "payload"),
        ["symbol"],
        [F.col("fetched_at").desc(), F.col("run_id").desc(), F.col("payload").desc_nulls_last()],
    )
    # The parser stops at the end of the object; text behind it makes the payload invalid.
    is_object = F.json_object_keys("payload").isNotNull() & F.col("payload").rlike(r"\}\s*$")
    found = F.try_variant_get(F.try_parse_json("payload"), f"$.{field}", "variant")
    is_text = F.schema_of_variant(found) == "STRING"
    text = F.when(is_text, F.get_json_object("payload", f"$.{field}"))
    value = F.when(is_object, F.coalesce(text, F.lit(NOT_NAMED)))
    parsed = latest.select("symbol", value.alias(field))
    return listing.select("symbol").join(parsed, "symbol", "left")


def industry_refresh(listing: DataFrame, profiles: DataFrame) -> DataFrame:
    """``symbol, industry`` for every listed symbol (see :func:`profile_field`)."""
    return profile_field(listing, profiles, "industry")


def sector_refresh(listing: DataFrame, profiles: DataFrame) -> DataFrame:
    """``symbol, sector`` for every listed symbol (see :func:`profile_field`)."""
    return profile_field(listing, profiles, "sector")
