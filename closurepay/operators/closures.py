"""Closure export: typing, cleaning and the validation reports around it.

The raw export has 13 text columns (plus landing metadata). Cleaning is a single
projection followed by one filter, so it runs map-side with no shuffle and the
reports below are cheap side branches of the same scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closurepay.functions.cache import per_context
from closurepay.functions.parsing import (
    blank_to_null,
    closure_timestamp,
    fail_if,
    is_bad_closure_timestamp,
    is_bad_int,
    null_if_text,
    null_if_zero,
    strict_int,
)

# The 13 columns of the city's closure export, in file order.
EXPORT_COLUMNS = [
    "ID", "id_rechov", "me_k_rechov", "me_shem_rechov", "ad_k_rechov", "ad_shem_rechov",
    "tr_from", "tr_to", "k_sug", "t_sug", "k_sgira", "shaot", "sw_laila",
]

# The four street columns a clean closure must have.
STREET_COLUMNS = ["FromStreetCode", "FromStreetName", "ToStreetCode", "ToStreetName"]

CLEAN_COLUMNS = [
    "ObjectId", "StreetClosureId", "FromStreetCode", "FromStreetName", "ToStreetCode",
    "ToStreetName", "ClosureStartTimestamp", "ClosureEndTimestamp", "ClosureTypeId",
    "ClosureTypeName", "ClosureCode", "ClosureDescription", "NightClosureRaw",
]

# Export fields that must convert to integers or timestamps.
INTEGER_FIELDS = ["ID", "id_rechov", "me_k_rechov", "ad_k_rechov", "k_sug", "k_sgira"]
TIMESTAMP_FIELDS = ["tr_from", "tr_to"]


@per_context
def closure_columns() -> dict[str, Column]:
    """Clean column expressions over the raw export columns.

    Strings lose U+0020 padding and blank becomes NULL; integers are strict;
    codes of 0 and names of '0' mean unknown; bounds must be dd/MM/yyyy H:mm; a
    missing end takes the start, making a one-day closure.
    """
    start = closure_timestamp("tr_from")
    return {
        "ObjectId": strict_int("ID"),
        "StreetClosureId": strict_int("id_rechov"),
        "FromStreetCode": null_if_zero(strict_int("me_k_rechov")),
        "FromStreetName": null_if_text(blank_to_null("me_shem_rechov")),
        "ToStreetCode": null_if_zero(strict_int("ad_k_rechov")),
        "ToStreetName": null_if_text(blank_to_null("ad_shem_rechov")),
        "ClosureStartTimestamp": start,
        "ClosureEndTimestamp": F.coalesce(closure_timestamp("tr_to"), start),
        "ClosureTypeId": strict_int("k_sug"),
        "ClosureTypeName": blank_to_null("t_sug"),
        "ClosureCode": strict_int("k_sgira"),
        "ClosureDescription": blank_to_null("shaot"),
        "NightClosureRaw": blank_to_null("sw_laila"),
    }


def conform_closures(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed closure rows, before the street filter. ``keep`` carries extra raw
    columns (such as ``source_file``) through unchanged."""
    return raw.select(*_aliased_closure_columns(), *[F.col(k) for k in (keep or [])])


@per_context
def _aliased_closure_columns() -> list[Column]:
    return [e.alias(name) for name, e in closure_columns().items()]


@per_context
def has_all_streets() -> Column:
    return F.col("FromStreetCode").isNotNull() & F.col("FromStreetName").isNotNull() \
        & F.col("ToStreetCode").isNotNull() & F.col("ToStreetName").isNotNull()


def clean_closures(raw: DataFrame, keep: list[str] | None = None, on_error: str = "null") -> DataFrame:
    """Clean closure table: one row per raw row (repeats stay) with all four
    street columns known. Inverted and NULL-start rows stay.

    ``on_error="null"`` turns a value that does not convert into NULL;
    ``on_error="fail"`` stops the job at the first such value, naming the
    record and field, whatever the session's ANSI setting.
    """
    if on_error == "fail":
        raw = raw.filter(fail_if(_any_bad_value(), _bad_value_message()))
    elif on_error != "null":
        raise ValueError(f"on_error must be 'null' or 'fail', not {on_error!r}")
    return conform_closures(raw, keep).filter(has_all_streets())


def _bad_checks() -> list[tuple[str, Column]]:
    return [(f, is_bad_int(f)) for f in INTEGER_FIELDS] + \
        [(f, is_bad_closure_timestamp(f)) for f in TIMESTAMP_FIELDS]


def _any_bad_value() -> Column:
    cond = F.lit(False)
    for _, bad in _bad_checks():
        cond = cond | bad
    return cond


def _bad_value_message() -> Column:
    first_bad = F.coalesce(*[F.when(bad, F.concat(F.lit(f"{f}="), F.col(f))) for f, bad in _bad_checks()])
    return F.concat(F.lit("closure record "), F.coalesce(F.col("ID"), F.lit("?")),
                    F.lit(" has a value that does not convert: "), first_bad)


def inverted_closures(clean: DataFrame) -> DataFrame:
    """Validation report: clean rows whose end is strictly before their start.
    Removes nothing from the clean table."""
    return clean.filter(F.col("ClosureEndTimestamp") < F.col("ClosureStartTimestamp"))


def incomplete_closures(raw: DataFrame) -> DataFrame:
    """Raw rows removed by cleaning for a missing street column, with the names
    of the missing columns in order."""
    typed = conform_closures(raw, keep=["ID", "source_file"])
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in STREET_COLUMNS])
    return typed.filter(~has_all_streets()).select("ID", "source_file", missing.alias("missing"))


def unparseable_closure_values(raw: DataFrame) -> DataFrame:
    """One row per raw row and checked field whose value is present, not blank,
    and fails its conversion. A code of 0 is a sentinel, not an error."""
    checks = [
        F.struct(F.lit(f).alias("field"), F.col(f).alias("raw_value"), is_bad_int(f).alias("bad"))
        for f in INTEGER_FIELDS
    ] + [
        F.struct(F.lit(f).alias("field"), F.col(f).alias("raw_value"),
                 is_bad_closure_timestamp(f).alias("bad"))
        for f in TIMESTAMP_FIELDS
    ]
    # filter() on the array keeps only failing fields before the generator,
    # so clean rows emit nothing.
    bad = F.filter(F.array(*checks), lambda s: s["bad"])
    return raw.select("ID", "source_file", F.explode(bad).alias("v")).select(
        "ID", "source_file", F.col("v.field").alias("field"), F.col("v.raw_value").alias("raw_value"))


def late_closure_records(raw: DataFrame) -> DataFrame:
    """Clean rows that landed only after the closure had ended, with how many
    whole days late."""
    clean = clean_closures(raw, keep=["ID", "source_file", "ingested_at"])
    end = F.col("ClosureEndTimestamp")
    return clean.filter(F.col("ingested_at") > end).select(
        "ID", "source_file", "ingested_at", end.alias("ClosureEndTimestamp"),
        F.datediff(F.to_date("ingested_at"), F.to_date(end)).alias("days_late"))
