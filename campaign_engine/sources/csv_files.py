"""CSV I/O for external systems: import customer files and export scored and mailing files."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from campaign_engine.columns import FEATURES
from campaign_engine.errors import ConfigurationError, InputError
from campaign_engine.functions.sql import column_map, aliased_columns
from campaign_engine.sources import filesystem, schemas
from campaign_engine.sources.schemas import (
    Schema,
    conform_to_schema,
    to_ddl,
    require_columns,
)
from campaign_engine.sources.tables import read_table

_log = logging.getLogger(__name__)

CURRENT = "current"
_EXPORT_MARKER = "_campaign_engine_export"

# Use RFC 4180 quoting and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def replace_csv(
    frame: DataFrame, path: str, free_text: bool = False, split_by: Sequence[str] = ()
) -> DataFrame:
    """Create or replace the CSV export at `<path>/current`, and return its stored rows.

    That directory only ever contains one complete export. The previous export is archived under
    `_earlier`, and nothing else at `path` is modified. Each part file has a header, and reading the
    files in name order preserves the row order of `frame`. Nulls are written as empty fields and
    empty strings as `""`. The `split_by` columns become partition directories and are omitted from
    the files.
    """
    spark = frame.sparkSession
    current_path = f"{path}/{CURRENT}"
    current_exists = filesystem.exists(spark, current_path)
    if current_exists and not filesystem.exists(
        spark, f"{current_path}/{_EXPORT_MARKER}"
    ):
        raise ConfigurationError(
            f"{current_path} was not written by this library; choose another path."
        )
    run_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_path = f"{path}/_unfinished/{run_id}"
    frame.write.partitionBy(*split_by).options(**_CSV_OPTIONS, lineSep="\n").csv(
        staging_path
    )
    filesystem.touch(spark, f"{staging_path}/{_EXPORT_MARKER}")
    if current_exists:
        filesystem.rename(spark, current_path, f"{path}/_earlier/until-{run_id}")
    filesystem.rename(spark, staging_path, current_path)
    _log.info("Wrote %s", current_path)
    return read_csv(spark, current_path, dict(frame.dtypes), free_text)


def read_csv(
    spark: SparkSession, path: str, schema: Schema, free_text: bool = False
) -> DataFrame:
    """Read a CSV whose header exactly matches `schema`, failing fast on malformed records.

    With `free_text`, values may span multiple lines and empty strings are distinct from nulls.
    It is off by default because multiline files cannot be split across tasks.
    """
    reader = spark.read.schema(to_ddl(schema)).options(
        **_CSV_OPTIONS, mode="FAILFAST", enforceSchema=False
    )
    if free_text:
        # Spark converts every field equal to `nullValue` to null, even a quoted one. Use a
        # random sentinel so that only unquoted empty fields are read as null.
        reader = reader.options(
            multiLine=True, lineSep="\n", nullValue=uuid.uuid4().hex
        )
    return reader.csv(path)


def read_customers(
    spark: SparkSession,
    path: str,
    required_columns: Iterable[str] = FEATURES,
    id_type: str = "string",
) -> DataFrame:
    """Read a customer file: Parquet if `path` ends in `.parquet`, else CSV with a header.

    Columns are resolved by name. `customer_id` and `required_columns` must be present; other
    columns in the customer schema are optional. CSV IDs are read as `id_type`, whose string default
    supports both numeric IDs and UUIDs. Parquet IDs remain numeric or string, as stored.

    Any numeric notation is accepted, so 1, 1.0 and 1e0 parse to the same flag. A value that cannot
    be cast to its column's type raises an error naming the value and the column.
    """
    return _read_by_name(
        spark,
        path,
        {**schemas.CUSTOMERS_SCHEMA, "customer_id": id_type},
        required_columns,
    )


def read_scored(spark: SparkSession, path: str, id_type: str = "string") -> DataFrame:
    """Read the output of the scoring job."""
    schema = {**schemas.SCORED_SCHEMA, "customer_id": id_type}
    return _read_by_name(spark, path, schema, ("predicted_score", "model_decile"))


def is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _read_by_name(
    spark: SparkSession, path: str, schema: Schema, required_columns: Iterable[str]
) -> DataFrame:
    if is_parquet(path):
        df = read_table(spark, path)
        has_string_ids = ("customer_id", "string") in df.dtypes
        schema = {**schema, "customer_id": "string" if has_string_ids else "bigint"}
    else:
        is_export = filesystem.exists(spark, f"{path}/{CURRENT}/{_EXPORT_MARKER}")
        csv_path = f"{path}/{CURRENT}" if is_export else path
        raw_df = read_csv(
            spark, csv_path, dict.fromkeys(_read_header(spark, csv_path), "string")
        )
        df = _cast_numeric_columns(raw_df, schema, path)
    require_columns(df.columns, ("customer_id", *required_columns), path)
    return conform_to_schema(
        df, {name: schema[name] for name in schema if name in df.columns}, path
    )


def _cast_numeric_columns(raw_df: DataFrame, schema: Schema, source: str) -> DataFrame:
    """Cast the numeric columns of `schema` after validating all their values in a single scan."""

    def build_cast_expr(name: str, dtype: str) -> str:
        if dtype == "double":
            return f"try_cast({name} AS double)"
        decimal_expr = f"try_cast({name} AS decimal(38, 18))"
        integer_expr = f"if({decimal_expr} = floor({decimal_expr}), try_cast({decimal_expr} AS {dtype}), NULL)"
        # Failed casts are slow, so only plain integer strings are cast directly.
        return f"if({name} RLIKE '^-?[0-9]+$', try_cast({name} AS {dtype}), {integer_expr})"

    numeric_columns = (
        name for name in raw_df.columns if schema.get(name, "string") != "string"
    )
    cast_exprs = {name: build_cast_expr(name, schema[name]) for name in numeric_columns}
    invalid_exprs = {
        name: f"min(if({expr} IS NULL, {name}, NULL))"
        for name, expr in cast_exprs.items()
    }
    for name, invalid_value in zip(
        invalid_exprs,
        raw_df.select(*aliased_columns(**invalid_exprs)).first() or (),
        strict=True,
    ):
        if invalid_value is not None:
            expected = "a number" if schema[name] == "double" else "a whole number"
            raise InputError(
                f"{source} has {invalid_value!r} in the column {name}, which needs {expected}"
            )
    return raw_df.withColumns(column_map(**cast_exprs))


def _read_header(spark: SparkSession, path: str) -> list[str]:
    try:
        header = spark.read.options(**_CSV_OPTIONS).csv(path).columns
    except AnalysisException as error:
        raise InputError(f"No readable CSV file at {path}") from error
    if not header:
        raise InputError(f"{path} has no header line")
    return header
