"""Company profiles: blending the overview and profile responses, and their rejects.

Each overview call is paired with the profile call of the same requested symbol on the
same UTC day (the latest one if there are several). The profile side is first reduced to
one row per (request_symbol, day) with an aggregate, so the pairing is a plain equi-join
with no many-to-many growth, whichever symbol is polled most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.json import last_wins_members, looks_like_object, parsed_json
from tickwright.functions.time import utc_date


def _variant_kind(v: Column) -> Column:
    """Top-level JSON kind of a variant scalar or container, upper case ('STRING', 'OBJECT<...')."""
    return F.schema_of_variant(v)


def _overview_fields(overview: DataFrame) -> DataFrame:
    with last_wins_members(overview.sparkSession):
        parsed = overview.withColumn("_v", F.when(looks_like_object(F.col("body")), parsed_json(F.col("body"))))
    sym = F.try_variant_get(F.col("_v"), "$.Symbol", "variant")

    def field(name: str) -> Column:
        return F.try_variant_get(F.col("_v"), f"$.{name}", "string")

    return parsed.select(
        F.col("response_id").alias("overview_response_id"), "request_symbol", "fetched_at",
        F.col("http_status").alias("overview_status"),
        utc_date(F.col("fetched_at")).alias("fetch_date"),
        F.col("_v").isNotNull().alias("overview_object"),
        F.when(_variant_kind(sym) == "STRING", field("Symbol")).alias("symbol"),
        field("Name").alias("name"),
        field("Sector").alias("sector"),
        field("Industry").alias("industry"),
        field("Exchange").alias("exchange"),
    )


def _profile_fields(profile: DataFrame) -> DataFrame:
    """One row per (request_symbol, UTC day): that day's latest profile call, by time then id."""
    latest = (profile.groupBy("request_symbol", utc_date(F.col("fetched_at")).alias("fetch_date"))
              .agg(F.max(F.struct("fetched_at", "response_id", "http_status", "body")).alias("p")))
    with last_wins_members(profile.sparkSession):
        parsed = latest.withColumn("_v", F.when(F.col("p.body").rlike(r"^\s*\["), parsed_json(F.col("p.body"))))
    first = F.try_variant_get(F.col("_v"), "$[0]", "variant")
    return parsed.select(
        "request_symbol", "fetch_date",
        F.col("p.response_id").alias("profile_response_id"),
        F.col("p.http_status").alias("profile_status"),
        F.coalesce(_variant_kind(first).startswith("OBJECT"), F.lit(False)).alias("profile_object"),
        F.try_variant_get(F.col("_v"), "$[0].ipoDate", "string").alias("ipo_date"),
        F.try_variant_get(F.col("_v"), "$[0].isActivelyTrading", "boolean").alias("is_active"),
    )


def paired_profiles(overview: DataFrame, profile: DataFrame) -> DataFrame:
    """Every overview call with its paired profile call (if any) and a reject reason (if any)."""
    pairs = _overview_fields(overview).join(_profile_fields(profile), ["request_symbol", "fetch_date"], "left")
    reason = (F.when(F.col("overview_status").isNull() | (F.col("overview_status") != 200), "overview_status")
              .when(~F.col("overview_object") | F.col("symbol").isNull() | (F.col("symbol") == ""),
                    "overview_invalid")
              .when(F.col("profile_response_id").isNull(), "profile_missing")
              .when(F.col("profile_status").isNull() | (F.col("profile_status") != 200), "profile_status")
              .when(~F.col("profile_object"), "profile_empty"))
    return pairs.withColumn("reason", reason)


BLEND_COLUMNS = ("overview_response_id", "request_symbol", "fetched_at", "symbol", "name", "sector", "industry",
                 "exchange", "ipo_date", "is_active")


def profile_blend(overview: DataFrame, profile: DataFrame) -> DataFrame:
    """One seven-field company profile per valid (overview, profile) pair."""
    return paired_profiles(overview, profile).where(F.col("reason").isNull()).select(*BLEND_COLUMNS)


def reject_profiles(overview: DataFrame, profile: DataFrame) -> DataFrame:
    """Overview calls that give no profile, with the first reason that applies."""
    return (paired_profiles(overview, profile).where(F.col("reason").isNotNull())
            .select("overview_response_id", "request_symbol", "fetched_at", "reason"))


VERSION_FIELDS = ("name", "sector", "exchange", "industry", "ipo_date", "is_active")


def profile_versions(blended: DataFrame) -> DataFrame:
    """Every version of each symbol's profile and the period it was current.

    A version is a run of consecutive blended profiles that agree in all six fields (NULL
    agrees with NULL); a profile that returns after a different one is a new version.
    """
    calls = Window.partitionBy("symbol").orderBy("fetched_at", "overview_response_id")
    same = F.lit(True)
    for field in VERSION_FIELDS:
        same = same & F.col(field).eqNullSafe(F.lag(field).over(calls))
    starts = (F.row_number().over(calls) == 1) | ~same
    numbered = (blended.withColumn("_starts", starts.cast("int"))
                .withColumn("version_no", F.sum("_starts").over(calls).cast("int")))
    versions = (numbered.groupBy("symbol", "version_no", *VERSION_FIELDS)
                .agg(F.min("fetched_at").alias("valid_from"), F.count("*").alias("seen_count"))
                .withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy("symbol").orderBy("version_no"))))
    return versions.select("symbol", "version_no", *VERSION_FIELDS, "valid_from", "valid_to",
                           F.col("valid_to").isNull().alias("is_current"), "seen_count")
