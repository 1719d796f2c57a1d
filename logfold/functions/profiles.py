"""Fields of a profile such as `First=Ada,Email=ada@mail.example`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logfold.functions.binding import bind_once


def fields(profile: Column) -> Column:
    """Parse a profile into a map of field name to value. A null profile yields an empty map.

    Each entry is split on its first `=`; entries without one are ignored. Duplicate names keep the
    last value. Deduplication is sort-based, so it stays efficient for profiles with many fields.
    """

    def parse_field(entry: Column, position: Column) -> Column:
        name = F.substring_index(entry, "=", 1)
        value = F.substr(entry, F.instr(entry, "=") + 1)
        return F.struct(
            name.alias("name"), position.alias("position"), value.alias("text")
        )

    def deduplicate_by_name(sorted_fields: Column) -> Column:
        return F.filter(
            sorted_fields,
            lambda field, i: ~field["name"].eqNullSafe(
                F.get(sorted_fields, i + 1)["name"]
            ),
        )

    entries = F.filter(
        F.split(F.coalesce(profile, F.lit("")), ","), lambda entry: entry.contains("=")
    )
    unique_fields = bind_once(
        F.sort_array(F.transform(entries, parse_field)), deduplicate_by_name
    )
    return F.map_from_entries(
        F.transform(unique_fields, lambda field: F.struct(field["name"], field["text"]))
    )


def extract_field(profile: Column, name: str) -> Column:
    """Return the value of the last field with the given name, or null if it is missing."""
    delimited = F.concat(F.lit(","), profile)
    marker = f",{name}="
    return F.when(
        delimited.contains(marker),
        F.substring_index(F.substring_index(delimited, marker, -1), ",", 1),
    )


def extract_email(profile: Column) -> Column:
    """Return the lowercased `Email` field if it contains `@`, otherwise null."""
    email = extract_field(profile, "Email")
    return F.when(email.contains("@"), F.lower(email))


def mail_domain(profile: Column) -> Column:
    """Return the email domain (the text after the last `@`), or null if the profile has no email address."""
    return F.substring_index(extract_email(profile), "@", -1)
