"""Removing boilerplate lines that occur on many sites.

How far a line spreads is the number of distinct sites that carry it.  Every
distinct line gets a HyperLogLog sketch of its sites; sketches of one line merge
by aggregation, so a line on a third of all pages costs no more than another.
Lines whose estimate is too close to the limit to be sure get an exact count.

A boilerplate line stays in the document with the smallest id that carries it
and is removed everywhere else.  So no text disappears from the corpus, even
where a whole document was copied to many sites.

All work is done by Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.common import written

# Sketches of 2^9 registers have a standard error of about 4.6%; an estimate within
# four standard errors of the limit is checked by an exact count.
SKETCH_LG_K = 9
NEAR = 4 * 1.04 / 2 ** (SKETCH_LG_K / 2)


def _lines(docs: DataFrame) -> DataFrame:
    """Non-blank lines: their document (id and hash of the text), site, place and hash."""
    return (docs.select("doc_id", F.col("source").alias("site"),
                        F.xxhash64("text").alias("text_key"),
                        F.posexplode(F.split("text", "\n")).alias("place", "line"))
            .select("doc_id", "site", "text_key", "place", F.trim("line").alias("line"))
            .where("line <> ''")
            .select("doc_id", "site", "text_key", "place", F.xxhash64("line").alias("line_key")))


def boilerplate(docs: DataFrame, min_sites: int) -> DataFrame:
    """``line_key`` of every line on at least ``min_sites`` sites, and the id that keeps it."""
    lines = _lines(docs).where("site is not null")
    sites = written(
        lines.groupBy("line_key")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_LG_K)).alias("sites"),
             F.min("doc_id").alias("keeper"))
        .where(F.col("sites") >= min_sites * (1 - NEAR)), "line-sites")
    sure = F.col("sites") > min_sites * (1 + NEAR)
    exact = (lines.select("line_key", "site").distinct()
             .join(sites.where(~sure).select("line_key", "keeper"), "line_key")
             .groupBy("line_key", "keeper").count().where(F.col("count") >= min_sites))
    return sites.where(sure).select("line_key", "keeper").unionByName(exact.drop("count"))


def remove_spread_lines(docs: DataFrame, min_sites: int) -> DataFrame:
    """``docs`` without boilerplate lines, and ``n_removed``, the number of lines taken out.

    ``docs`` has ``doc_id``, ``text``, ``source`` and any other columns, which stay as
    they are; ``n_chars`` is counted anew if it is there.  Lines are compared without
    surrounding blanks.  Blank lines and null texts stay.  Documents without a source
    do not count as a site, but lose boilerplate lines as well.  Repeated rows are
    treated alike.
    """
    taken = (_lines(docs).join(boilerplate(docs, min_sites), "line_key")
             .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
             .groupBy("doc_id", "text_key")
             .agg(F.array_sort(F.collect_set("place")).alias("places")))
    whole = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("text_key"))
    joined = whole.join(taken.withColumnRenamed("text_key", "taken_key"),
                        F.col("doc.doc_id").eqNullSafe(taken["doc_id"])
                        & (F.col("text_key") == F.col("taken_key")), "left")
    lines = F.split("doc.text", "\n")
    # What stays are the runs of lines between those taken out.
    edges = F.concat(F.array(F.lit(-1)), F.col("places"), F.array(F.size(lines)))
    runs = F.transform(F.sequence(F.lit(1), F.size("places") + 1), lambda i: F.slice(
        lines, F.element_at(edges, i) + 2, F.element_at(edges, i + 1) - F.element_at(edges, i) - 1))
    text = F.when(F.col("places").isNull(), F.col("doc.text")).otherwise(
        F.array_join(F.flatten(runs), "\n"))
    fresh = {"text": text, "n_chars": F.length(text).cast("long")}
    return joined.select(*[fresh.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns
                           if c != "n_removed"],
                         F.coalesce(F.size("places"), F.lit(0)).alias("n_removed"))
