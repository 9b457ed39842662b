"""Daily-price payloads: hashing, staging order, parsing, rejects and the latest bar.

A *response* is one call of the daily-price endpoint (``price_responses``); replayed
rows repeat a response_id with identical values. A *payload* is one distinct content:
all responses whose bodies have the same content hash. A payload is timed by its first
delivery (earliest ``fetched_at``, then smallest ``response_id``), and only that
delivery's body is parsed for bars.

Plan shape at scale: the first-delivery choice is an aggregate on ``data_hash`` with
map-side partial aggregation, so the many repeated deliveries of one content collapse
before the shuffle; parsing is a narrow ``from_json`` + ``posexplode``; the latest-bar
choice is an aggregate on ``(symbol, date)``, which spreads even a very hot symbol over
its dates; the windows downstream then see at most one row per symbol and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.functions.json import (
    canonical_json,
    hash_of,
    last_wins_members,
    looks_like_object,
    parsed_json,
    use_last_wins_members,
)
from tickwright.functions.series_text import plain_canonical_text
from tickwright.functions.text import parse_decimal, parse_iso_date, parse_whole_number
from tickwright.schemas import BAR_FIELDS, BAR_SCHEMA, DOCUMENT_SCHEMA, META, PAYLOAD_SCHEMA, PRICE_COLUMNS, SERIES

# Bodies are read as strictly as JSON demands; ``_broken`` is set where any part does not fit the schema.
READING = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "_broken"}
ENTRY_VALUES = (*PRICE_COLUMNS, "trade_volume")


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per response_id; replayed copies carry identical values."""
    return responses.dropDuplicates(["response_id"])


def _without(text: Column, character: str) -> Column:
    return F.replace(text, F.lit(character), F.lit(""))


def _without_blanks(text: Column) -> Column:
    """A JSON text without the blanks that common writers put after colons and commas."""
    close = F.replace(F.replace(text, F.lit('": '), F.lit('":')), F.lit(', "'), F.lit(',"'))
    return F.when(F.contains(text, F.lit('": ')), close).otherwise(text)


def with_plain_series_text(df: DataFrame, body: str, out: str) -> DataFrame:
    """Add the canonical text of bodies whose daily series has only plain entries, NULL for all others."""
    return df.withColumn(out, plain_canonical_text(F.col(body)))


def _entry_text(key: Column, entry: Column) -> Column:
    """An entry of the series as canonical JSON writes it, NULL where a value is missing."""
    values = [part for f in BAR_FIELDS for part in (F.lit(f'"{f}":"'), entry.getField(f), F.lit('",'))]
    bar = F.concat(F.lit('"'), key, F.lit('":{'), *values[:-1], F.lit('"}'))
    return F.when(entry.isNull(), F.concat(F.lit('"'), key, F.lit('":null'))).otherwise(bar)


def with_usual_text(df: DataFrame, body: str, out: str) -> DataFrame:
    """Add the canonical text of bodies that have the vendor's usual form, NULL for all others.

    Such a body is an object with a header and a daily series, all of whose leaves are strings
    without escapes. Its text is put together from the parsed fields, several times faster than
    ``canonical_json`` writes the same text. The series must stand in the body just as its entries
    are written, but for blanks between them. What is left of the body is short. Anything else in
    it shows by its length: what the schema does not know is missing from the written header, and
    a leaf that is no string gains quotes there. Blanks do not count.
    """
    text, document, entries = F.col(body), F.col("_document"), F.col("_entries")
    read = df.withColumn("_document", F.from_json(text, f"struct<{DOCUMENT_SCHEMA}, _broken: string>", READING))
    plain = document["_broken"].isNull() & (F.octet_length(text) == F.length(text)) & ~F.contains(text, F.lit("\\"))
    listed = F.transform(F.map_entries(document[SERIES]), lambda e: F.struct(e["key"].alias("key"), _entry_text(e["key"], e["value"]).alias("text")))
    read = read.withColumns({"_entries": F.when(plain, listed), "_close": _without_blanks(text),
                             "_header": F.to_json(F.struct(document[META].alias(META), F.create_map().cast("map<string, string>").alias(SERIES)))})
    once = F.size(F.array_distinct(entries["key"])) == F.size(entries)
    read = read.withColumn("_series", F.when(once, F.array_join(entries["text"], ",")))
    read = read.withColumn("_rest", F.when(F.contains("_close", F.col("_series")), F.replace("_close", F.col("_series"), F.lit(""))))
    rest, header = F.col("_rest"), F.col("_header")
    quotes = F.length(rest) - F.length(_without(rest, '"')) == F.length(header) - F.length(_without(header, '"'))
    others = F.length(_without(rest, " ")) == F.length(_without(header, " "))
    # Canonical JSON sorts names by UTF-16 code units, which is the order of the bytes in ASCII texts.
    in_order = F.array_join(F.sort_array(entries)["text"], ",")
    written = F.concat(F.substr(header, F.lit(1), F.length(header) - 2), in_order, F.lit("}}"))
    return read.select(*df.columns, F.when(quotes & others & ~F.contains(header, F.lit("\\")), written).alias(out))


def with_content_hash(df: DataFrame, body: str = "body", out: str = "data_hash") -> DataFrame:
    """Add the content hash of a body column (NULL for a NULL body) and a JSON-parse flag.

    ``is_json`` is true when the body parses as JSON; the hash is taken over its canonical
    text then, over the raw text otherwise.
    """
    use_last_wins_members(df.sparkSession)
    usual = F.coalesce("_plain", "_usual")
    hashed = with_plain_series_text(df, body, "_plain").withColumn("_other", F.when(F.col("_plain").isNull(), F.col(body)))
    hashed = with_usual_text(hashed, "_other", "_usual").withColumn("_canonical", F.when(usual.isNull(), canonical_json(F.col(body))))
    return (hashed
            .withColumns({out: F.when(usual.isNotNull(), F.sha2(usual, 256)).otherwise(hash_of(F.col("_canonical"), F.col(body))),
                          "is_json": usual.isNotNull() | F.col("_canonical").isNotNull()})
            .drop("_plain", "_other", "_usual", "_canonical"))


def payload_hashes(responses: DataFrame) -> DataFrame:
    """Content hash of every distinct response with a body."""
    return (with_content_hash(distinct_responses(responses).where(F.col("body").isNotNull()))
            .select("response_id", "request_symbol", "fetched_at", "data_hash"))


def first_deliveries(responses: DataFrame) -> DataFrame:
    """One row per distinct content: its first delivery (earliest fetched_at, smallest id).

    Returns data_hash, response_id, request_symbol, fetched_at and body. Responses with a
    NULL body carry no content and are skipped. The min over a struct whose leading fields
    are (fetched_at, response_id) picks the first delivery; partial aggregation keeps only
    one copy of each content per map task before the shuffle.
    """
    hashed = with_content_hash(responses.where(F.col("body").isNotNull()))
    first = (hashed.groupBy("data_hash")
             .agg(F.min(F.struct("fetched_at", "response_id", "request_symbol", "body", "is_json")).alias("d")))
    return first.select("data_hash", "d.response_id", "d.request_symbol", "d.fetched_at", "d.body", "d.is_json")


def _parsed(body: Column) -> Column:
    return F.from_json(body, PAYLOAD_SCHEMA)


def is_json_object(body: Column) -> Column:
    """The body parses as a JSON object (repeated member names allowed).

    Build DataFrames that use it inside ``last_wins_members``.
    """
    return looks_like_object(body) & parsed_json(body).isNotNull()


def _read_once(df: DataFrame, body: str) -> DataFrame:
    """Add ``_documents``, whose only element is the parsed body where ``_fits``.

    A body fits if it is one JSON object and every part that the schema knows has its type.
    """
    # Inside a list, text after the body is an error or a second element (see ``parsed_json``).
    listed = F.from_json(F.concat(F.lit('{"v":['), F.col(body), F.lit("]}")), f"struct<v: array<struct<{DOCUMENT_SCHEMA}>>, _broken: string>", READING)
    # As a generator, so that the text is parsed once and not again for every field and filter.
    read = df.select("*", F.inline(F.array(listed)).alias("_documents", "_broken"))
    fits = F.col("_broken").isNull() & (F.size("_documents") == 1) & ~F.contains(F.col(body), F.lit("]"))
    return read.withColumn("_fits", F.coalesce(fits, F.lit(False)))


def entry_texts(df: DataFrame, body: str = "body", json_flag: str | None = None) -> DataFrame:
    """One row per entry of the body's daily series, for bodies that are JSON objects.

    Keeps the input columns and adds symbol, date_text, entry_pos and the texts of the prices and
    the volume. Bodies are read in one pass. Only where that finds a part that does not fit is
    each entry read by itself, so that one odd entry cannot void the series.
    """
    keep = [c for c in df.columns if c not in (body, json_flag)]
    text = F.col(body)
    with last_wins_members(df.sparkSession):
        objects = _read_once(df.where(looks_like_object(text)), body).where(F.col("_fits") | (F.col(json_flag) if json_flag else is_json_object(text)))
    single = _parsed(text)
    by_entry = F.transform_values(single.getField(SERIES), lambda _, entry: F.from_json(entry, BAR_SCHEMA))
    document = F.col("_documents")[0]
    series = objects.select(
        *keep, F.when(F.col("_fits"), document.getField(META)).otherwise(single.getField(META)).getField("2. Symbol").alias("symbol"),
        F.when(F.col("_fits"), document.getField(SERIES)).otherwise(by_entry).alias("_series"))
    entries = series.select(*keep, "symbol", F.posexplode("_series").alias("_pos", "date_text", "_entry"))
    return entries.select(*keep, "symbol", "date_text", (F.col("_pos") + 1).cast("int").alias("entry_pos"),
                          *(F.col("_entry").getField(f).alias(c) for f, c in zip(BAR_FIELDS, ENTRY_VALUES)))


def typed_entries(entries: DataFrame) -> DataFrame:
    """Entries with their date (strict yyyy-mm-dd), prices and volume read from the texts."""
    return entries.withColumns({"date": parse_iso_date(F.col("date_text")), **{c: parse_decimal(F.col(c)) for c in PRICE_COLUMNS},
                                "trade_volume": parse_whole_number(F.col("trade_volume"))})


def explode_entries(df: DataFrame, body: str = "body", json_flag: str | None = None) -> DataFrame:
    """One row per entry of the body's daily series, for bodies that are JSON objects.

    Keeps the input columns and adds symbol (the header's '2. Symbol' as written),
    date_text, date (strict yyyy-mm-dd), entry_pos (1-based position in the body text),
    the four prices and trade_volume. A repeated date gives one row per occurrence; an
    entry whose value is not an object (null included) has NULL prices and volume.
    """
    keep = [c for c in df.columns if c not in (body, json_flag)]
    return typed_entries(entry_texts(df, body, json_flag)).select(*keep, "symbol", "date_text", "date", "entry_pos", *ENTRY_VALUES)


def parse_bars(responses: DataFrame) -> DataFrame:
    """Every series entry of every distinct response whose body is a JSON object."""
    rows = distinct_responses(responses).select("response_id", "fetched_at", "body")
    return explode_entries(rows).select(
        "response_id", "fetched_at", "symbol", "date_text", "date", "entry_pos",
        "open_price", "high_price", "low_price", "close_price", "trade_volume")


def _payload_rows(payloads: DataFrame) -> tuple[DataFrame, str | None]:
    flag = "is_json" if "is_json" in payloads.columns else None
    return payloads.select(F.col("response_id").alias("payload_id"), F.col("fetched_at").alias("payload_time"), "body",
                           *([flag] if flag else [])), flag


def payload_bars(payloads: DataFrame) -> DataFrame:
    """Bars of first-delivery bodies, with the payload's time and id.

    ``payloads`` has one row per content with response_id, fetched_at and body (the
    output of ``first_deliveries`` or a staged payload table renamed to those columns).
    Only entries with a symbol and a valid date are kept.
    """
    rows, flag = _payload_rows(payloads)
    return (explode_entries(rows, json_flag=flag)
            .where(F.col("symbol").isNotNull() & F.col("date").isNotNull()))


def latest_payload_versions(payloads: DataFrame) -> DataFrame:
    """``latest_versions`` of the payloads' bars.

    A bar comes again with every delivery that reaches back to it, so the latest is chosen
    among the texts, and only its own are read as date and numbers.
    """
    rows, flag = _payload_rows(payloads)
    best = (entry_texts(rows, json_flag=flag).where(F.col("symbol").isNotNull()).groupBy("symbol", "date_text")
            .agg(F.max(F.struct("payload_time", "payload_id", "entry_pos", F.col("date_text").alias("day"), *ENTRY_VALUES)).alias("b")))
    return (typed_entries(best.select("symbol", "b.*").withColumnRenamed("day", "date_text")).where(F.col("date").isNotNull())
            .select("symbol", "date", "payload_time", F.col("payload_id").alias("source_response_id"), "entry_pos", *ENTRY_VALUES))


def latest_versions(bars: DataFrame) -> DataFrame:
    """Keep, per (symbol, date), the bar of the latest payload, then the later entry.

    payload_time, source_response_id and entry_pos, which decide, stay beside the values.

    The order is (payload_time, payload_id, entry_pos), all descending; values are
    copied as parsed, NULLs included. Expressed as an aggregate on (symbol, date) so
    map-side partial aggregation merges overlapping payloads before the shuffle and no
    single symbol lands in one task.
    """
    best = (bars.groupBy("symbol", "date")
            .agg(F.max(F.struct("payload_time", "payload_id", "entry_pos", "open_price", "high_price",
                                "low_price", "close_price", "trade_volume")).alias("b")))
    return best.select("symbol", "date", "b.*").withColumnRenamed("payload_id", "source_response_id")


def latest_from_payload_bars(bars: DataFrame) -> DataFrame:
    """The values of ``latest_versions`` and the response that each bar came from."""
    return latest_versions(bars).select("symbol", "date", *ENTRY_VALUES, "source_response_id")


def latest_of_payloads(payloads: DataFrame) -> DataFrame:
    """The values of ``latest_payload_versions`` and the response that each bar came from."""
    return latest_payload_versions(payloads).select("symbol", "date", *ENTRY_VALUES, "source_response_id")


def latest_bars(responses: DataFrame) -> DataFrame:
    """One bar per (symbol, date): the latest delivered version."""
    return latest_of_payloads(first_deliveries(responses))


def staged_as_payloads(staged: DataFrame) -> DataFrame:
    """View a staged payload table as payload rows (response_id, fetched_at, body)."""
    return staged.select("response_id", F.col("ingestion_timestamp").alias("fetched_at"),
                         F.col("raw_json").alias("body"))


def reject_payloads(responses: DataFrame) -> DataFrame:
    """Responses whose body yields no series entry, with the first reason that applies.

    no_body: NULL or blank text; not_json: not a JSON object; no_series: no
    'Time Series (Daily)' object; empty_series: that object has no entries.
    """
    rows = distinct_responses(responses)
    with last_wins_members(rows.sparkSession):
        flagged = rows.withColumn("_object", is_json_object(F.col("body")))
    series = _parsed(F.col("body")).getField(SERIES)
    reason = (F.when(F.col("body").isNull() | F.col("body").rlike(r"^\s*$"), "no_body")
              .when(~F.col("_object"), "not_json")
              .when(series.isNull(), "no_series")
              .when(F.size(series) == 0, "empty_series"))
    return (flagged.withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select("response_id", "request_symbol", "fetched_at", "http_status", "reason"))


def payload_headers(responses: DataFrame) -> DataFrame:
    """Header fields, entry count and valid date range of each body holding 'Meta Data'."""
    rows = distinct_responses(responses).select("response_id", "fetched_at", "body")
    with last_wins_members(rows.sparkSession):
        objects = rows.where(is_json_object(F.col("body")))
    p = objects.withColumn("_p", _parsed(F.col("body"))).where(F.col("_p").getField(META).isNotNull())
    meta = F.col("_p").getField(META)
    series = F.col("_p").getField(SERIES)
    keys = F.when(series.isNull(), F.array().cast("array<string>")).otherwise(F.map_keys(series))
    valid = F.filter(F.transform(keys, parse_iso_date), lambda d: d.isNotNull())
    return p.select(
        "response_id", "fetched_at",
        meta.getField("1. Information").alias("information"),
        meta.getField("2. Symbol").alias("symbol"),
        meta.getField("3. Last Refreshed").alias("last_refreshed"),
        meta.getField("4. Output Size").alias("output_size"),
        meta.getField("5. Time Zone").alias("time_zone"),
        F.size(keys).cast("int").alias("entry_count"),
        F.size(valid).cast("int").alias("valid_dates"),
        F.array_min(valid).alias("oldest_date"),
        F.array_max(valid).alias("newest_date"),
    )
