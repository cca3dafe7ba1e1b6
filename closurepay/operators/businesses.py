"""Business register: flattening, typing, filtering and keeping the current record.

The register arrives as paged responses, each holding an array of records. The
array is exploded (one task per input split, no shuffle), typed in one
projection, and reduced to one record per business with an aggregate of
``max(struct(ordering keys, record))``. That aggregate combines map-side, so a
business id with a huge number of versions (all NULL ids form one group) is
pre-reduced in every task before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closurepay.functions.cache import per_context
from closurepay.functions.parsing import (
    epoch_millis_to_date,
    epoch_millis_to_utc_date,
    import_timestamp,
    trim_spaces,
)

# Raw record fields under ``attributes``, in register order.
ATTRIBUTE_FIELDS = [
    "OBJECTID", "date_import", "id_esek", "ms_bayit", "ms_mezahe_machzik_rashi",
    "shem_machzik_rashi", "shem_rechov", "shetach", "shimush", "sw_taun_rishui",
    "tr_hakama", "x_coord", "y_coord",
]

CLEAN_COLUMNS = [
    "ObjectId", "ImportDate", "BusinessId", "HouseNumber", "MainOwnerId", "MainOwnerName",
    "StreetName", "Area", "Usage", "RequiresLicense", "EstablishmentDate", "XCoordinate",
    "YCoordinate", "GeometryX", "GeometryY",
]

# Identifier columns; a record with nothing but these carries no data.
IDENTIFIER_COLUMNS = ["ObjectId", "BusinessId", "MainOwnerId"]
DATA_COLUMNS = [c for c in CLEAN_COLUMNS if c not in IDENTIFIER_COLUMNS]


def flatten_features(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One flat row per element of every ``features`` array, values unchanged.

    NULL or empty arrays give no row; repeated records stay. ``geometry.x`` and
    ``geometry.y`` become ``geometry_x`` and ``geometry_y``.
    """
    keep = keep if keep is not None else ["page_id"]
    exploded = pages.select(*keep, F.explode("features").alias("f"))
    return exploded.select(
        *keep,
        *[F.col(f"f.attributes.{name}").alias(name) for name in ATTRIBUTE_FIELDS],
        F.col("f.geometry.x").alias("geometry_x"),
        F.col("f.geometry.y").alias("geometry_y"),
    )


@per_context
def business_columns() -> dict[str, Column]:
    """Clean column expressions over a flattened record."""
    return {
        "ObjectId": F.col("OBJECTID").cast("long"),
        "ImportDate": import_timestamp("date_import"),
        "BusinessId": F.col("id_esek").cast("long"),
        "HouseNumber": trim_spaces("ms_bayit"),
        "MainOwnerId": trim_spaces("ms_mezahe_machzik_rashi"),
        "MainOwnerName": trim_spaces("shem_machzik_rashi"),
        "StreetName": trim_spaces("shem_rechov"),
        "Area": F.col("shetach").cast("double"),
        "Usage": trim_spaces("shimush"),
        "RequiresLicense": F.col("sw_taun_rishui").try_cast("int"),
        "EstablishmentDate": epoch_millis_to_utc_date("tr_hakama"),
        "XCoordinate": F.col("x_coord").cast("double"),
        "YCoordinate": F.col("y_coord").cast("double"),
        "GeometryX": F.col("geometry_x").cast("double"),
        "GeometryY": F.col("geometry_y").cast("double"),
    }


@per_context
def has_data() -> Column:
    """True when any column other than the identifiers is non-NULL ("" counts)."""
    cond = F.lit(False)
    for c in DATA_COLUMNS:
        cond = cond | F.col(c).isNotNull()
    return cond


def typed_records(pages: DataFrame, keep: list[str] | None = None, zone: str = "UTC") -> DataFrame:
    """Converted and trimmed records, before the data filter. ``zone`` is the
    time zone whose calendar day ``EstablishmentDate`` takes."""
    keep = keep or []
    flat = flatten_features(pages, keep=keep)
    if zone == "UTC":
        cols = _aliased_business_columns()
    else:
        cols = [(epoch_millis_to_date("tr_hakama", zone) if n == "EstablishmentDate" else e).alias(n)
                for n, e in business_columns().items()]
    return flat.select(*cols, *keep)


@per_context
def _aliased_business_columns() -> list[Column]:
    return [e.alias(n) for n, e in business_columns().items()]


def data_records(pages: DataFrame, keep: list[str] | None = None, zone: str = "UTC") -> DataFrame:
    """Records that pass the data filter of cleaning."""
    return typed_records(pages, keep, zone).filter(has_data())


# What compensation needs to know of a business, beside its id.
PAID_COLUMNS = ["StreetName", "Area"]


@per_context
def _ranking_keys() -> tuple[Column, Column]:
    """Latest ImportDate first (NULL last), then highest ObjectId; with the paid columns, and with all.

    Struct comparison ranks NULL fields lowest, so ``max`` of this key picks the
    newest dated record. The columns that follow break any remaining tie. Those that
    decide the pay come first, so that both keys pick the same street and area.
    """
    newest = [F.col("ImportDate").isNotNull().alias("_dated"), F.col("ImportDate").alias("_import"), F.col("ObjectId").alias("_object")]
    others = [c for c in CLEAN_COLUMNS if c not in PAID_COLUMNS]
    return F.struct(*newest, *PAID_COLUMNS), F.struct(*newest, *PAID_COLUMNS, *others)


def latest_per_business(records: DataFrame, paid_only: bool = False) -> DataFrame:
    """One record per BusinessId (all NULL ids form one group): the winner under
    the ranking above. Partial aggregation bounds per-task work for hot ids.
    ``paid_only`` keeps the id and the columns that decide the pay, so the shuffle
    carries little else."""
    paid, full = _ranking_keys()
    best = records.groupBy("BusinessId").agg(F.max(paid if paid_only else full).alias("best"))
    if paid_only:
        return best.select("BusinessId", *[F.col(f"best.{c}").alias(c) for c in PAID_COLUMNS])
    return best.select(*[F.col(f"best.{c}").alias(c) for c in CLEAN_COLUMNS])


def clean_businesses(pages: DataFrame, zone: str = "UTC", paid_only: bool = False) -> DataFrame:
    """Clean business table: one current record per business.

    ``zone`` chooses the time zone of ``EstablishmentDate`` (the calendar day of
    the epoch millisecond there); the default is UTC. ``paid_only`` returns
    ``BusinessId``, ``StreetName`` and ``Area`` alone.
    """
    return latest_per_business(data_records(pages, zone=zone), paid_only)


def empty_business_records(pages: DataFrame) -> DataFrame:
    """Records cleaning drops because they carry nothing beyond identifiers."""
    typed = typed_records(pages, keep=["page_id"])
    return typed.filter(~has_data()).select(
        "page_id", F.col("ObjectId").alias("OBJECTID"), F.col("BusinessId").alias("id_esek"))


def superseded_business_versions(pages: DataFrame) -> DataFrame:
    """Records that lost to a newer record of the same business.

    The kept record per id comes from the same aggregate as cleaning; records
    are matched back to it with a NULL-safe key so the NULL-id group works.
    """
    records = data_records(pages, keep=["page_id"])
    kept = latest_per_business(records.drop("page_id")).select(
        F.col("BusinessId").alias("k_id"), F.col("ObjectId").alias("KeptObjectId"),
        F.col("ImportDate").alias("KeptImportDate"))
    joined = records.join(kept, records["BusinessId"].eqNullSafe(kept["k_id"]), "inner")
    losers = joined.filter(~F.col("ObjectId").eqNullSafe(F.col("KeptObjectId")))
    same = F.coalesce(F.col("ImportDate") == F.col("KeptImportDate"), F.lit(False))
    return losers.select("page_id", "ObjectId", "BusinessId", "ImportDate", "KeptObjectId",
                         same.alias("SameImportDate"))


def business_street_changes(pages: DataFrame, clean: DataFrame | None = None) -> DataFrame:
    """Businesses whose records name more than one street, with the street the
    current record keeps."""
    records = data_records(pages)
    if clean is None:
        clean = latest_per_business(records)
    per_id = records.filter(F.col("BusinessId").isNotNull()).groupBy("BusinessId").agg(
        F.array_sort(F.collect_set("StreetName")).alias("Streets"),
        F.countDistinct("ObjectId").alias("Versions"))
    moved = per_id.filter(F.size("Streets") > 1)
    current = clean.select("BusinessId", F.col("StreetName").alias("CurrentStreet"))
    return moved.join(current, "BusinessId", "left").select(
        "BusinessId", "CurrentStreet", "Streets", "Versions")


def repeated_register_records(pages: DataFrame) -> DataFrame:
    """OBJECTIDs that occur in more than one features element, and whether all
    copies are identical (NULLs equal, NaN equal to NaN)."""
    flat = flatten_features(pages, keep=["page_id"]).filter(F.col("OBJECTID").isNotNull())
    # NaN == NaN and NULL == NULL under Spark's grouping semantics, so a record
    # hash-free identity is the struct of all fields itself.
    payload = F.struct(*[c for c in ATTRIBUTE_FIELDS if c != "OBJECTID"], "geometry_x", "geometry_y")
    grouped = flat.groupBy("OBJECTID").agg(
        F.count("*").alias("copies"),
        F.countDistinct("page_id").alias("pages"),
        F.min(payload).alias("_lo"),
        F.max(payload).alias("_hi"),
    )
    return grouped.filter(F.col("copies") > 1).select(
        "OBJECTID", "copies", "pages",
        F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))


def failed_register_pages(pages: DataFrame) -> DataFrame:
    """Responses that failed (NULL features or an error body)."""
    return pages.filter(F.col("features").isNull() | F.col("error").isNotNull()).select(
        "page_id", "source_file", "fetched_at",
        F.col("error.code").alias("error_code"), F.col("error.message").alias("error_message"))


def register_completeness(pages: DataFrame) -> DataFrame:
    """One-row answer to whether the fetched register is complete.

    A single aggregate over the elements (pages without elements kept by an
    outer explode), so page counts, element counts and the distinct id count
    come from one pass.
    """
    failed = F.col("features").isNull() | F.col("error").isNotNull()
    elements = pages.select(
        "page_id",
        failed.alias("_failed"),
        (F.size("features") == 0).alias("_empty"),
        F.coalesce(F.col("exceededTransferLimit"), F.lit(False)).alias("_more"),
        F.posexplode_outer("features").alias("_pos", "f"),
    )
    stats = elements.agg(
        F.countDistinct("page_id").alias("Pages"),
        F.countDistinct(F.when(F.col("_failed"), F.col("page_id"))).alias("FailedPages"),
        F.countDistinct(F.when(F.col("_empty"), F.col("page_id"))).alias("EmptyPages"),
        F.count("_pos").alias("Records"),
        F.countDistinct("f.attributes.OBJECTID").alias("DistinctObjectIds"),
        F.max(F.when(~F.col("_failed"), F.struct("page_id", "_more"))).alias("_last"),
    )
    last_more = F.coalesce(F.col("_last._more"), F.lit(False))
    return stats.select(
        "Pages", "FailedPages", "EmptyPages", "Records", "DistinctObjectIds",
        last_more.alias("LastPageHasMore"),
        ((F.col("FailedPages") == 0) & ~last_more).alias("Complete"))
