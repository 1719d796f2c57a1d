"""Serialization formats for published results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logfold.functions.instants import format_iso_timestamp


def encode_count(count: Column) -> Column:
    """Encode a count as 8 big-endian bytes."""
    return F.unhex(F.lpad(F.hex(count), 16, "0"))


def decode_count(encoded: Column) -> Column:
    """Decode 8 big-endian bytes as a signed integer."""
    return F.conv(F.hex(encoded), 16, -10).cast("bigint")


def is_text(encoded: Column) -> Column:
    """Check whether bytes are valid UTF-8. Null is accepted because it represents a missing key or a tombstone."""
    return encoded.isNull() | F.is_valid_utf8(encoded.cast("string"))


def format_transaction_json(name: Column, amount: Column, time: Column) -> Column:
    """Serialize a transaction as JSON, e.g. `{"name":"ada","amount":42,"time":"2024-03-01T09:30:00.250Z"}`."""
    return F.to_json(
        F.struct(
            name.alias("name"),
            amount.alias("amount"),
            format_iso_timestamp(time).alias("time"),
        )
    )


def format_balance_json(count: Column, balance: Column, time: Column) -> Column:
    """`{"count":3,"balance":25,"time":"2024-01-01T00:00:06.120Z"}`"""
    return F.to_json(
        F.struct(
            count.alias("count"),
            balance.alias("balance"),
            format_iso_timestamp(time).alias("time"),
        )
    )


def format_enriched_purchase(purchase: Column, profile: Column) -> Column:
    """Format as `Purchase=<p>,UserInfo=[<profile>]`, or `Purchase=<p>,UserInfo=null` if the profile is null."""
    user_info = F.coalesce(F.concat(F.lit("["), profile, F.lit("]")), F.lit("null"))
    return F.concat(F.lit("Purchase="), purchase, F.lit(",UserInfo="), user_info)
