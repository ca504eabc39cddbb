"""Exact de-duplication by sorting documents on their content.

Texts are equal when they agree after white space is deleted. Splitters sampled
from the data range-partition the normalised texts, Spark's external sort puts
equal texts next to each other, and comparing neighbours in full finds each run of
copies, its size and its best row. The copies of one text are dealt over several
pieces, so that a text which fills a third of the table is sorted by several tasks;
only the pieces' runs, one row each, then meet under the text's SHA-256.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .text import BLANK, read_documents, written

#: Leading characters of the normalised text that the sampled splitters look at; comparisons read it all.
SPLITTER_CHARS = 32


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: list[str] | None = None, pieces: int = 32) -> DataFrame:
    """One row per document with its group of equal texts.

    Returns ``row`` (a struct of the ``carry`` columns), ``id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256``. The row with the most characters
    in its original text stays, then the smallest id (null ids last); of fully
    repeated rows, one stays. A null text counts as empty; an empty table gives
    an empty result. Columns outside ``carry`` are ignored, whatever their names.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    body = F.regexp_replace(text, f"{BLANK}+", "")
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in carry or [id_col]]).alias("row"),
        F.col(id_col).alias("id"),
        F.char_length(text).alias("chars"),
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(pieces)).alias("piece"),
        body.alias("body"),
    ).withColumn("lead", F.substring("body", 1, SPLITTER_CHARS))
    copies = Window.partitionBy("lead", "piece", "body").orderBy(F.desc("chars"), F.asc_nulls_last("id"))
    ranked = rows.repartitionByRange("lead", "piece").select(
        "row",
        "id",
        "chars",
        "piece",
        (F.row_number().over(copies) == 1).alias("first"),
        F.count(F.lit(1)).over(copies.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("copies"),
        F.sha2("body", 256).alias("sha"),
    )
    ranked = written(ranked, "content-sort")
    # One row per run of equal neighbours; a text has at most one run in each piece.
    best = F.struct((-F.col("chars")).alias("less"), F.col("id").isNull().alias("no_id"), F.col("id").alias("id"), "piece")
    runs = ranked.where("first").groupBy("sha").agg(F.sum("copies").alias("size"), F.min(best).alias("best"), F.collect_list("piece").alias("pieces"))
    groups = runs.where("size > 1").select("sha", "size", "best", F.explode("pieces").alias("piece"))
    alone = F.col("size").isNull()
    return ranked.join(groups, ["sha", "piece"], "left").select(
        "row",
        "id",
        F.when(alone, F.col("id")).otherwise(F.col("best.id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (alone | (F.col("first") & (F.col("piece") == F.col("best.piece")))).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of equal texts, all columns unchanged."""
    return copy_groups(docs, id_col, text_col, carry=docs.columns).where("kept").select("row.*")


def run_content_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the equal text that stays, its group's size and the digest of its normalised text."""
    return copy_groups(read_documents(spark, data_dir)).select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")
