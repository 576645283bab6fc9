"""Exact duplicates by progressive refinement.

Rows are grouped by the length of their text and a hash of its start, then
only the rows of groups with company are hashed in full. White space does not
count: texts that differ in nothing else are copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.llm.stored import stored
from tidelog.operators.smalljoin import MAX_BROADCAST_ROWS

WHITE_SPACE = " \t\n\x0b\x0c\r"
PREFIX_CHARS = 128


def without_space(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The members of all groups of two or more equal texts.

    Columns: ``copy_id``, ``copy_length``, ``copy_start`` and ``copy_hash`` (the
    last three tell apart rows that share an id), ``copy_rows``, ``keep_id``,
    ``group_size`` and ``kept``. The row with the most characters before white
    space is taken out stays, then the smallest id.
    Rows repeated with their id are one member here, with their number in
    ``copy_rows``, but count in the size.
    """
    content = without_space(F.col(text))
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.char_length(F.coalesce(text, F.lit(""))).alias("n_chars"),
        F.octet_length(content).alias("length"),
        F.xxhash64(F.substring(content, 1, PREFIX_CHARS)).alias("start"),
        content.alias("content"),
    )
    alike = stored(rows.groupBy("length", "start").count().where("count > 1").drop("count"), "exact_dedup")
    full = F.sha2("content", 256).alias("full")
    narrow = ["id", "n_chars", "length", "start"]
    if alike.count() <= MAX_BROADCAST_ROWS:
        hashed = rows.join(F.broadcast(alike), ["length", "start"], "left_semi").select(*narrow, full)
    else:
        # Too many groups for every task: hash first, so that no text is shuffled.
        hashed = rows.select(*narrow, full).join(alike, ["length", "start"], "left_semi")
    hashed = stored(hashed, "exact_dedup")
    # The smallest id of each size, then the largest size.
    groups = (
        hashed.groupBy("full", "n_chars")
        .agg(F.count("*").alias("n"), F.min("id").alias("id"))
        .groupBy("full")
        .agg(F.sum("n").alias("group_size"), F.max_by("id", "n_chars").alias("keep_id"))
        .where("group_size > 1")
    )
    members = hashed.groupBy("id", "length", "start", "full").agg(F.count("*").alias("copy_rows"))
    kept = F.col("id").eqNullSafe(F.col("keep_id"))
    return members.join(groups, "full").select(
        F.col("id").alias("copy_id"),
        F.col("length").alias("copy_length"),
        F.col("start").alias("copy_start"),
        F.col("full").alias("copy_hash"),
        "copy_rows",
        "keep_id",
        "group_size",
        kept.alias("kept"),
    )


def _same_row(docs: DataFrame, members: DataFrame, id_col: str, text: str) -> Column:
    """Whether a document is one of the members of :func:`copy_groups`."""
    content = without_space(docs[text])
    return (
        docs[id_col].eqNullSafe(members["copy_id"])
        & (F.octet_length(content) == members["copy_length"])
        & (F.xxhash64(F.substring(content, 1, PREFIX_CHARS)) == members["copy_start"])
        # Hashes have one length. Not written as an equality, which would be a key
        # of the join and hash every text, not only those that agree so far.
        & F.sha2(content, 256).startswith(members["copy_hash"])
    )


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``keep_id`` (id of the copy that stays), ``group_size`` and ``kept`` to every row.

    Columns of these names are replaced. A text without copies keeps itself.
    """
    members = copy_groups(docs, id_col, text)
    docs = docs.drop("keep_id", "group_size", "kept")
    alone = members["group_size"].isNull()
    return docs.join(members, _same_row(docs, members, id_col, text), "left").select(
        *[docs[c] for c in docs.columns],
        F.when(alone, docs[id_col]).otherwise(members["keep_id"]).alias("keep_id"),
        F.coalesce(members["group_size"], F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(members["kept"], F.lit(True)).alias("kept"),
    )


def _few(members: DataFrame) -> DataFrame:
    return F.broadcast(members) if members.count() <= MAX_BROADCAST_ROWS else members


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with one of each group of copies; columns stay as they are.

    Of copies that share their id too, one with the most characters stays.
    """
    members = stored(copy_groups(docs, id_col, text).where("not kept or copy_rows > 1"), "exact_dedup")
    gone = _few(members.where("not kept"))
    rest = docs.join(gone, _same_row(docs, gone, id_col, text), "left_anti")
    repeated = members.where("kept")
    if repeated.isEmpty():
        return rest
    repeated = _few(repeated)
    is_repeated = _same_row(rest, repeated, id_col, text)
    whole = F.struct(*[F.col(c) for c in docs.columns]).alias("whole")
    one = (
        rest.join(repeated, is_repeated, "left_semi")
        .select(whole, F.col(id_col).alias("id"), F.col(text).alias("content"))
        .groupBy("id", F.sha2(without_space(F.col("content")), 256))
        .agg(F.max_by("whole", F.char_length(F.coalesce("content", F.lit("")))).alias("row"))
    )
    return rest.join(repeated, is_repeated, "left_anti").unionByName(one.select("row.*"))
