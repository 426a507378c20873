"""Schemas for the input tables and the intermediate datasets passed between jobs."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from campaign_engine.columns import (
    BASE_SCORE,
    CONTACT_COLUMNS,
    FEATURES,
    OCCASION_FLAGS,
    OUTCOME,
    PURCHASE_FLAGS,
)
from campaign_engine.errors import InputError
from campaign_engine.functions.signals import SHARE_COLUMNS
from campaign_engine.functions.sql import quoted

Schema = Mapping[str, str]

CUSTOMERS_SCHEMA: Schema = {
    "customer_id": "bigint",
    BASE_SCORE: "double",
    **dict.fromkeys(PURCHASE_FLAGS + OCCASION_FLAGS, "int"),
    "total_orders_lifetime": "int",
    "lifetime_value": "double",
    "days_since_last_order": "int",
    OUTCOME: "int",
}

SCORED_SCHEMA: Schema = {
    "customer_id": "bigint",
    "predicted_score": "double",
    "model_decile": "int",
    "model_subdecile": "string",
    **dict.fromkeys(SHARE_COLUMNS + FEATURES, "double"),
}

CONTACT_SCHEMA: Schema = {
    **dict.fromkeys(CONTACT_COLUMNS, "string"),
    "current_client_cust_id": "bigint",
}

# Column name suffix for each feature in a saved model.
MODEL_SUFFIXES = dict(
    zip(FEATURES, ("base", "1yr", "2yr", "m1", "m2", "m3"), strict=True)
)

MODELS_SCHEMA: Schema = {
    "model_version": "string",
    "intercept": "double",
    **{f"coef_{suffix}": "double" for suffix in MODEL_SUFFIXES.values()},
    **{
        f"{side}_{suffix}": "double"
        for suffix in MODEL_SUFFIXES.values()
        for side in ("lower", "upper")
    },
}

TABLE_SCHEMAS: Mapping[str, Schema] = {
    "customer_signals": CUSTOMERS_SCHEMA,
    "upload_lines": {
        "file_name": "string",
        "line_no": "int",
        "exported_at": "timestamp_ntz",
        "line_text": "string",
    },
    "scoring_models": MODELS_SCHEMA,
    "contact_records": {
        "enterprise_id": "bigint",
        "update_date": "timestamp_ntz",
        **CONTACT_SCHEMA,
        "country": "string",
        "nixie_flag": "string",
        "mailable_flag": "string",
        "address_deliverability_code": "string",
        "deceased_flag": "string",
        "loaded_at": "timestamp_ntz",
    },
    "order_headers": {
        "order_id": "bigint",
        "enterprise_id": "bigint",
        "email_address": "string",
        "order_source": "string",
        "order_date": "timestamp_ntz",
        "merchandise_amount": "decimal(12,2)",
        "shipping_amount": "decimal(12,2)",
        "loaded_at": "timestamp_ntz",
    },
    "order_line_items": {
        "order_id": "bigint",
        "line_no": "int",
        "sku": "string",
        "quantity": "int",
    },
    "order_payments": {"order_id": "bigint", "payment_type": "string"},
    "order_adjustments": {
        "original_order_id": "bigint",
        "adjustment_type": "string",
        "adjustment_date": "timestamp_ntz",
        "agent_note": "string",
        "loaded_at": "timestamp_ntz",
    },
    "subscription_skus": {"sku": "string"},
    "email_safelist": {"email_address": "string", "file_date": "date"},
    "campaign_calendar": {
        "campaign_id": "bigint",
        "campaign_name": "string",
        "channel": "string",
        "campaign_kind": "string",
        "window_start": "date",
        "window_end": "date",
    },
    "campaign_audiences": {
        "enterprise_id": "bigint",
        "campaign_id": "bigint",
        "segment": "string",
        BASE_SCORE: "double",
    },
    "campaign_costs": {
        "cost_id": "bigint",
        "campaign_id": "bigint",
        "cost_item": "string",
        "fixed_cost": "decimal(12,2)",
        "cost_per_piece": "decimal(12,4)",
    },
}

# Source types that may be cast to each declared type.
_CASTABLE_TYPES = {
    "int": IntegralType,
    "bigint": IntegralType,
    "double": NumericType,
    "decimal(12,2)": NumericType,
    "decimal(12,4)": NumericType,
    "string": StringType,
    "date": (DateType, TimestampType, TimestampNTZType),
    "timestamp_ntz": (DateType, TimestampType, TimestampNTZType),
}


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in schema.items())


def cast_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in schema.items())
    )


def require_columns(
    available: Collection[str], required: Iterable[str], source: str
) -> None:
    missing = [name for name in required if name not in available]
    if missing:
        raise InputError(f"{source} lacks required columns: {', '.join(missing)}")


def conform_to_schema(df: DataFrame, schema: Schema, source: str) -> DataFrame:
    """Select and cast the `schema` columns, raising `InputError` for missing or mistyped ones."""
    actual_types = {field.name: field.dataType for field in df.schema}
    require_columns(actual_types, schema, source)
    type_mismatches = [
        f"{name} is {actual_types[name].simpleString()}, not {dtype}"
        for name, dtype in schema.items()
        if not isinstance(actual_types[name], _CASTABLE_TYPES[dtype])
    ]
    if type_mismatches:
        raise InputError(
            f"{source} has columns of the wrong type: {'; '.join(type_mismatches)}"
        )
    return df if dict(df.dtypes) == schema else cast_to_schema(df, schema)
