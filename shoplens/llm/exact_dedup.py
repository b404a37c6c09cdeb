"""Exact duplicates by deterministic block naming.

Every text is cut into blocks of fixed size. The distinct blocks are sorted
and get integers as names, so equal names mean equal blocks, without trusting
a hash. Adjacent names are then paired and the distinct pairs named in the
same way, until each text has one name. Texts with as many blocks and the
same name are equal, and texts that are equal always get the same name.

Copies are merged before each shuffle (distinct blocks, distinct pairs), and
the joins that hand out names can split a hot block, so a text that a third
of the documents share stays spread out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.corpus import lower_ascii, stored, whole_text

BLOCK = 8192  # characters


def named(values: DataFrame, columns: list[str]) -> DataFrame:
    """The distinct ``columns`` of ``values``, each with its own integer ``name``.

    Names follow the sorted order within each hash partition, so a partition
    that is computed again gives the same names.
    """
    return (values.select(*columns).distinct().sortWithinPartitions(*columns)
            .withColumn("name", F.monotonically_increasing_id()))


def blocks_of(text: Column, size: int) -> Column:
    """The text in pieces of ``size`` characters, the last one shorter; an empty text is one empty piece."""
    starts = F.sequence(F.lit(0), F.greatest(F.length(text) - 1, F.lit(0)), F.lit(size))
    return F.transform(starts, lambda at: F.substring(text, at + 1, F.lit(size)))


def text_names(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per document: row (its own number), doc_id, text_sha256, blocks and name.

    Documents have equal blocks and name exactly when their texts are equal
    after lower-casing A-Z.
    """
    text = docs.select("doc_id", lower_ascii(whole_text()).alias("text"))
    # Rows are numbered before they are cut, so all pieces of a text carry its number.
    pieces = text.withColumn("row", F.monotonically_increasing_id()).select(
        "row", "doc_id", F.sha2("text", 256).alias("text_sha256"),
        F.posexplode(blocks_of(F.col("text"), block)).alias("at", "piece"),
        F.greatest(F.ceil(F.length("text") / block), F.lit(1)).cast("int").alias("blocks"))
    names = named(text.select(F.explode(blocks_of(F.col("text"), block)).alias("piece")), ["piece"])
    level = stored(pieces.join(names, "piece").drop("piece"), "block-names")
    done = [level.where("blocks = 1")]
    level, width = level.where("blocks > 1"), 1
    while not level.isEmpty():
        width *= 2
        pairs = stored(level.groupBy("row", F.floor(F.col("at") / 2).alias("at")).agg(
            F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"),
            F.min("doc_id").alias("doc_id"), F.min("text_sha256").alias("text_sha256"),
            F.min("blocks").alias("blocks")), "block-pairs")
        level = stored(pairs.join(named(pairs, ["left", "right"]), ["left", "right"]), "block-names")
        done.append(level.where(F.col("blocks") <= width))
        level = level.where(F.col("blocks") > width)
    columns = ["row", "doc_id", "text_sha256", "blocks", "name"]
    result = done[0].select(columns)
    for part in done[1:]:
        result = result.unionByName(part.select(columns))
    return result


def find_copies(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts (null counts as empty) the row with the largest doc_id
    stays; a null doc_id is smaller than any other. Where rows repeat a doc_id
    and its text, exactly one of them is kept. An empty table gives no rows;
    other columns are ignored.
    """
    names = text_names(docs, block)
    groups = names.groupBy("blocks", "name").agg(
        F.max(F.struct("doc_id", "row")).alias("last"), F.count("*").alias("group_size"))
    return names.join(groups, ["blocks", "name"]).select(
        "doc_id", F.col("last.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("last.row")).alias("kept"),
        "text_sha256")
