"""Parsing and validation rules for tokens, votes, transactions, profile changes and purchases.

Every job starts from these views of the raw logs. Those without a shuffle also support streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logfold.functions.instants import parse_instant, utc_date
from logfold.functions.json_values import JsonObject, parse_json_object
from logfold.functions.nulls import all_not_null
from logfold.functions.text import tokens, words
from logfold.operators.deliveries import drop_retries

# Default set of allowed vote colors.
COLORS = ("red", "blue", "green")

# Matches the exact JSON layout that producers emit, with a plain integer amount and no escape sequences.
CANONICAL_TRANSACTION_PATTERN = r'\A\{"name":"[^"\\\x00-\x1f]*+","amount":-?(?:0|[1-9]\d{0,17}),"time":"[#-Z]*+"\}\z'


def sent_day() -> Column:
    """Return the UTC date on which a record was sent."""
    return utc_date(F.col("sent_at")).alias("sent_day")


def line_tokens(lines: DataFrame) -> DataFrame:
    """Explode lines into one row per token: `seq`, `sent_at`, the zero-based `pos` and `word`."""
    return lines.select(
        "seq",
        "sent_at",
        F.posexplode(tokens(F.col("record_value"))).alias("pos", "word"),
    )


def daily_tokens(lines: DataFrame) -> DataFrame:
    """Return one (sent_day, word) row per token, including empty tokens."""
    dated_lines = lines.select(sent_day(), "record_value")
    return dated_lines.select(
        "sent_day", F.explode(tokens(F.col("record_value"))).alias("word")
    )


def daily_words(lines: DataFrame) -> DataFrame:
    """Return one (sent_day, word) row per non-empty token."""
    return daily_tokens(lines).filter(F.col("word") != "")


def adjacent_words(lines: DataFrame) -> DataFrame:
    """Return one (word, next_word) row per bigram in each line."""
    word_arrays = lines.select(words(F.col("record_value")).alias("words"))
    exploded = word_arrays.select(
        "words", F.posexplode_outer("words").alias("pos", "word")
    )
    return exploded.select(
        "word", F.get("words", F.col("pos") + 1).alias("next_word")
    ).filter(all_not_null("next_word"))


def vote_user() -> Column:
    """Extract a vote's user: the lowercased text before the first comma."""
    return F.substring_index(F.lower("record_value"), ",", 1)


def vote_color() -> Column:
    """Extract a vote's color: the lowercased second field, or null if there is no comma."""
    return F.get(F.split(F.lower("record_value"), ",", 3), 1)


def valid_votes(votes: DataFrame, colors: Sequence[str] = COLORS) -> DataFrame:
    """Parse `user,color` records and return those with an allowed color as (seq, user_key, color, sent_at).

    Whitespace is not trimmed, an empty user is valid, and extra fields are ignored.
    """
    parsed = votes.select(
        "seq", vote_user().alias("user_key"), vote_color().alias("color"), "sent_at"
    )
    return parsed.filter(F.col("color").isin(list(colors)))


@cache
def transaction_payload(with_name: bool) -> Column:
    """Parse the record value into a struct of name, amount and raw time, or null if it is not a JSON object.

    Values in the canonical layout take a fast path that splits on quotes; all others fall back to the
    more expensive JSON parser. `amount` is null only if the field is missing.
    """
    value = F.col("record_value")

    def segment(from_end: int) -> Column:
        return F.substring_index(F.substring_index(value, '"', -from_end), '"', 1)

    def build_payload(name: Column, amount: Column, time: Column) -> Column:
        return F.struct(
            F.when(F.lit(with_name), name).alias("name"),
            amount.alias("amount"),
            time.alias("time"),
        )

    def extract_payload(json_obj: JsonObject) -> Column:
        return build_payload(
            json_obj.string("name"),
            json_obj.integer("amount"),
            json_obj.members["time"],
        )

    fast_path = build_payload(
        segment(8), F.btrim(segment(5), F.lit(":,")).cast("bigint"), segment(2)
    )
    fallback = parse_json_object(value, ["name", "amount", "time"], extract_payload)
    return F.when(value.rlike(CANONICAL_TRANSACTION_PATTERN), fast_path).otherwise(
        fallback
    )


@cache
def _validate_payload() -> Column:
    """Build a struct of the typed fields and reject reason from `_payload` and the parsed `_time`."""
    payload, time = F.col("_payload"), F.col("_time")
    is_valid = payload["amount"].isNotNull() & time.isNotNull()
    reason = (
        F.when(F.col("record_value").isNull(), "null_value")
        .when(payload.isNull(), "bad_json")
        .when(payload["amount"].isNull(), "no_amount")
        .when(time.isNull(), "bad_time")
    )
    fields = {"name": payload["name"], "amount": payload["amount"], "time": time}
    return F.struct(
        *(F.when(is_valid, fields[name]).alias(name) for name in fields),
        reason.alias("reject_reason"),
    )


def parse_transactions(log: DataFrame, with_name: bool = True) -> DataFrame:
    """Add `name`, `amount` and `time` from the JSON value, or a `reject_reason` if it is malformed.

    The reason is the first match among `null_value`, `bad_json` (not a single JSON object),
    `no_amount` and `bad_time` (not a valid UTC timestamp). An amount of any type is accepted and coerced
    to an integer. If `with_name` is false, the name is not extracted and stays null.
    """
    with_payload = log.withColumn("_payload", transaction_payload(with_name))
    parsed = with_payload.withColumn("_time", parse_instant(F.col("_payload.time")))
    # The generator blocks predicate pushdown, which would duplicate the parsing in every filter on its result.
    return parsed.select(*log.columns, F.inline(F.array(_validate_payload())))


def typed_transactions(log: DataFrame) -> DataFrame:
    """Parse the log into a compact form suitable for caching or shuffling.

    The raw value is kept for rejected rows only, and the unused `name` column is dropped.
    """
    raw_if_rejected = F.when(F.col("reject_reason").isNotNull(), F.col("record_value"))
    return (
        parse_transactions(log, with_name=False)
        .withColumn("record_value", raw_if_rejected)
        .drop("name")
    )


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Return the malformed rows of a parsed log, with their raw value and `reject_reason`."""
    return parsed.filter(all_not_null("reject_reason")).drop("name", "amount", "time")


def valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the well-formed rows with a non-null key as (seq, account, amount, time, sent_at)."""
    valid = parsed.filter(
        F.col("record_key").isNotNull() & F.col("reject_reason").isNull()
    )
    return valid.select(
        "seq", F.col("record_key").alias("account"), "amount", "time", "sent_at"
    )


def booked(parsed: DataFrame) -> DataFrame:
    """Deduplicate a parsed log by record id, then return the valid rows.

    Later rows with the same id count as retries even if the first is invalid. Callers should cache the input.
    """
    return valid_rows(drop_retries(parsed))


def valid_transactions(log: DataFrame) -> DataFrame:
    """Return the valid transactions of a raw log, including retries."""
    return valid_rows(typed_transactions(log))


def booked_transactions(log: DataFrame) -> DataFrame:
    """Deduplicate a raw log and return its valid transactions, which are the ones that affect balances."""
    return valid_transactions(drop_retries(log))


def profile_changes(profiles: DataFrame) -> DataFrame:
    """Return the profile records with a non-null key. A null value is a tombstone that deletes the user."""
    return profiles.filter(all_not_null("record_key"))


def valid_purchases(purchases: DataFrame) -> DataFrame:
    """Return the purchases that have both a buyer and a product."""
    return purchases.filter(all_not_null("record_key", "record_value"))
