"""Parse and validate the raw lines of uploaded customer files.

Uploads are plain comma-separated text without quoting. Each field must match its declared format
exactly, which is stricter than a CSV reader's casts: those accept `1e3`, `+5` or `NaN`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from campaign_engine.columns import FEATURES, OCCASION_FLAGS, OUTCOME, PURCHASE_FLAGS
from campaign_engine.functions.sql import (
    all_of,
    any_of,
    pushdown_barrier,
    case_when,
    literal,
    aliased_columns,
)
from campaign_engine.sources.schemas import CUSTOMERS_SCHEMA, Schema

LINE_KEY = ["file_name", "line_no"]
IS_VALID = "status = 'ok'"

SOURCE_SCHEMA: Schema = {
    "file_name": "string",
    "line_no": "int",
    "exported_at": "timestamp_ntz",
}
VALID_LINES_SCHEMA: Schema = {**SOURCE_SCHEMA, **CUSTOMERS_SCHEMA}
REJECTED_LINES_SCHEMA: Schema = {
    **SOURCE_SCHEMA,
    "status": "string",
    "line_text": "string",
}

_TRIM_CHARS = literal(" \r")
_FLAGS = (*PURCHASE_FLAGS, *OCCASION_FLAGS, OUTCOME)

# Regex patterns for non-flag fields, by type. Integer lengths are capped to prevent overflow.
_TYPE_PATTERNS = {
    "bigint": "[0-9]{1,18}",
    "int": "[0-9]{1,9}",
    "double": r"-?[0-9]++(\.[0-9]++)?",
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse a batch or stream of `line_text` into `status` and the typed customer columns.

    Blank lines and headers are dropped. A valid line has the expected field count, a well-formed ID
    and well-formed model features. Otherwise `status` holds the rejection reason and all parsed
    values are null. Other malformed fields become null without rejecting the line.
    """
    fields = {
        name: f"btrim(get(_fields, {i}), {_TRIM_CHARS})"
        for i, name in enumerate(CUSTOMERS_SCHEMA)
    }

    def is_well_formed(name: str) -> str:
        if name in _FLAGS:
            return f"{fields[name]} IN ('0', '1')"
        anchored_pattern = rf"\A{_TYPE_PATTERNS[CUSTOMERS_SCHEMA[name]]}\z"
        return f"{fields[name]} RLIKE {literal(anchored_pattern)}"

    def cast_field(name: str) -> str:
        is_required = name == "customer_id" or name in FEATURES
        can_cast = IS_VALID if is_required else f"{IS_VALID} AND {is_well_formed(name)}"
        return f"if({can_cast}, CAST({fields[name]} AS {CUSTOMERS_SCHEMA[name]}), NULL)"

    status = case_when(
        [
            (f"size(_fields) != {len(CUSTOMERS_SCHEMA)}", "'field_count'"),
            (f"NOT {is_well_formed('customer_id')}", "'bad_id'"),
            (f"NOT {all_of(map(is_well_formed, FEATURES))}", "'bad_feature'"),
        ],
        "'ok'",
    )
    return (
        lines.filter(f"btrim(line_text, {_TRIM_CHARS}) != ''")
        .selectExpr("*", pushdown_barrier(_fields="split(line_text, ',')"))
        .filter(f"{fields['customer_id']} != 'customer_id'")
        .selectExpr("*", pushdown_barrier(status=status))
        .select(
            *lines.columns,
            "status",
            *aliased_columns(**{name: cast_field(name) for name in CUSTOMERS_SCHEMA}),
        )
    )


def filter_new_lines(lines: DataFrame, *tables: DataFrame) -> DataFrame:
    """Return the `lines` not in any of `tables`. Files older than the earliest line are pruned."""
    existing = reduce(
        DataFrame.union, (table.select(*SOURCE_SCHEMA) for table in tables)
    )
    min_exported_at = lines.selectExpr("min(exported_at)").scalar()
    return lines.join(
        existing.filter(col("exported_at") >= min_exported_at),
        list(SOURCE_SCHEMA),
        "left_anti",
    )


def find_duplicate_ids(lines: DataFrame) -> DataFrame:
    """Find customer IDs on multiple valid lines of one file, and flag conflicting feature values."""
    return (
        parse_lines(lines)
        .filter(IS_VALID)
        .select(*LINE_KEY, "customer_id", *FEATURES)
        .distinct()
        .groupBy("file_name", "customer_id")
        .agg(
            *aliased_columns(
                n_lines="count(*)",
                first_line_no="min(line_no)",
                last_line_no="max(line_no)",
                is_conflict=any_of(f"min({name}) != max({name})" for name in FEATURES),
            )
        )
        .filter("n_lines > 1")
    )


def load_report(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Count the distinct lines read, loaded, rejected and skipped for each file in `lines`."""
    read_counts = lines.groupBy("file_name").agg(
        *aliased_columns(n_read="count(DISTINCT line_no)")
    )
    status_counts = parsed.groupBy("file_name").agg(
        *aliased_columns(
            n_loaded=f"count_if({IS_VALID})", n_rejected=f"count_if(NOT {IS_VALID})"
        )
    )
    return (
        read_counts.join(status_counts, "file_name", "left")
        .fillna(0)
        .selectExpr("*", "n_read - n_loaded - n_rejected AS n_skipped")
    )
