"""Lines that many sites share, such as licence notes and cookie notices.

A line is boilerplate when it appears on enough different sites. The shorter a line, the more
often it recurs by chance, so the number of sites it needs falls steadily with its length: a
greeting needs hundreds, a sentence about ten, and three tell that a long passage was copied,
even if one large site holds most of its documents.

Each line hash gathers a HyperLogLog sketch of its sites; sketches merge by aggregation, so a
line that occurs everywhere leaves each task as one small row. Where the estimate is too close
to the threshold to trust, the sites of that line are counted exactly.
"""

from __future__ import annotations

from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_BITS = 12
LINE = ["_hash", "_check"]
# Rows of one line are dealt over so many tasks when shared lines are looked up.
SPREAD = 16
FEWEST_SITES = 3
# Bytes of letters and digits in a short sentence, the length for which ``min_sites`` is stated.
SENTENCE = 27


def needed_sites(size: Column, min_sites: int) -> Column:
    """Sites that make a line of ``size`` bytes boilerplate; null for a line without letters and digits."""
    by_length = F.ceil(min_sites * F.pow(SENTENCE / size, F.lit(1.5)))
    return F.when(size > 0, F.greatest(F.lit(min(min_sites, FEWEST_SITES)), by_length))


def _lines(documents: DataFrame, key: str, text: str, site: str) -> DataFrame:
    """One row per line that is not blank: site, key, position, a 128-bit hash and the bytes of its letters and digits."""
    line = F.trim(F.col("_line"))
    return (documents.select(F.col(key).alias("_key"), F.coalesce(F.col(site).cast("string"), F.lit("")).alias("_site"), F.col(text).alias("_text"))
            .select("_key", "_site", F.posexplode(F.split("_text", "\n")).alias("_at", "_line"))
            .where(line != "")
            .select("_key", "_site", "_at", F.xxhash64(line).alias("_hash"), F.xxhash64(line, F.lit("check")).alias("_check"),
                    F.octet_length(F.regexp_replace(line, r"[^\p{L}\p{N}]+", "")).alias("_size"),
                    # A line may stand in a third of all documents, so its rows are dealt by document too.
                    F.pmod(F.xxhash64("_key"), F.lit(SPREAD)).alias("_share")))


def _for_each_share(shared: DataFrame) -> DataFrame:
    """A copy of each row for every share of a line's documents."""
    return shared.withColumn("_share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))))


def shared_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Hashes of the lines found on as many sites as their length asks for, with their first occurrence."""
    spread = (lines.groupBy(*LINE)
              .agg(F.hll_sketch_agg("_site", F.lit(SKETCH_BITS)).alias("_sites"), F.min(F.struct("_key", "_at")).alias("_first"),
                   F.max("_size").alias("_size"))
              .select(*LINE, "_first", needed_sites(F.col("_size"), min_sites).alias("_needed"), F.hll_sketch_estimate("_sites").alias("_estimate")))
    # Four standard errors, and never less than the rounding of the estimate.
    margin = F.greatest(F.lit(0.75), 4 * 1.04 / sqrt(2 ** SKETCH_BITS) * F.col("_needed"))
    above = F.col("_estimate") - F.col("_needed")
    near = spread.where(F.abs(above) <= margin).select(*LINE, "_first", "_needed")
    exact = (lines.select(*LINE, "_share", "_site").join(_for_each_share(near.select(*LINE)), [*LINE, "_share"], "left_semi")
             .select(*LINE, "_site").distinct().groupBy(*LINE).agg(F.count("*").alias("_exact")))
    return (spread.where(above > margin).select(*LINE, "_first")
            .unionByName(near.join(exact, LINE).where("_exact >= _needed").select(*LINE, "_first")))


def without_shared_lines(documents: DataFrame, key: str = "doc_id", text: str = "text", site: str = "source", min_sites: int = 10,
                         removed: str | None = None) -> DataFrame:
    """Remove lines that many sites share from all documents but the first that has them.

    ``min_sites`` sites are enough for a short sentence; ``needed_sites`` tells how many other
    lines need, down to three. The first occurrence (least key, then least position) stays, so
    no content is lost to the corpus: of a text copied to many sites one whole copy remains.
    Lines are compared without outer blanks; those without letters and digits, such as rules and
    closing brackets, stay. All rows and columns stay; a text may become empty. Null texts stay
    null, null sites count as one site, and rows that repeat a key lose the same lines.
    ``removed`` names a column for the number of lines taken out.
    """
    lines = _lines(documents, key, text, site)
    gone = (lines.join(_for_each_share(shared_lines(lines, min_sites)), [*LINE, "_share"]).where(F.struct("_key", "_at") != F.col("_first"))
            .groupBy("_key").agg(F.collect_set("_at").alias("_gone")))
    # The text crosses the join as its lines, so they are not split again for each kept line.
    split = documents.withColumn(text, F.split(text, "\n"))
    found = split.join(gone, split[key] == gone["_key"], "left")
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size(text) - 1), F.col("_gone")), lambda at: F.get(F.col(text), at))
    columns: dict[str, Column] = {text: F.array_join(F.when(F.col("_gone").isNull(), F.col(text)).otherwise(kept), "\n")}
    if removed:
        columns[removed] = F.coalesce(F.size("_gone"), F.lit(0)).cast("long")
    return found.withColumns(columns).drop("_key", "_gone")
