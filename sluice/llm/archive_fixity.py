"""Fixity audit of web archive replicas: Merkle trees over records and byte ranges show where copies differ."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.session import cut_lineage

RANGE_BITS = (16, 20, 24, 28, 32)  # widths of the byte ranges of the tree's levels, from the leaves up
FILE_GROUPS = 4096  # groups of files just below the root


def warc_record(record_type: str, uri: Column, date: Column, content_type: str, body: Column) -> Column:
    """Bytes of a WARC 1.1 record with the given body; a null address or body counts as empty."""
    content = F.coalesce(body, F.lit("").cast("binary"))
    address = F.coalesce(uri, F.lit(""))
    name = F.md5(F.concat(address.cast("binary"), content))
    head = F.concat(
        F.lit(f"WARC/1.1\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <urn:md5:"), name,
        F.lit(">\r\nWARC-Target-URI: "), address, F.lit("\r\nWARC-Date: "), date,
        F.lit(f"\r\nContent-Type: {content_type}\r\nContent-Length: "), F.octet_length(content).cast("string"),
        F.lit("\r\n\r\n"))
    return F.concat(head.cast("binary"), content, F.lit("\r\n\r\n").cast("binary"))


def record_hashes(records: DataFrame, file_col: str = "file", offset_col: str = "offset",
                  record_col: str = "record") -> DataFrame:
    """Leaves of a replica's tree: ``file``, ``offset``, ``bytes`` and the SHA-256 ``hash`` of every record.

    A null record is hashed as an empty one; rows without a file or offset are not records and are left out.
    """
    record = F.coalesce(F.col(f"`{record_col}`").cast("binary"), F.lit("").cast("binary"))
    return records.select(
        F.col(f"`{file_col}`").alias("file"), F.col(f"`{offset_col}`").cast("long").alias("offset"),
        F.octet_length(record).cast("long").alias("bytes"), F.unhex(F.sha2(record, 256)).alias("hash"),
    ).dropna(subset=["file", "offset"])


def audit_replicas(left: DataFrame, right: DataFrame) -> DataFrame:
    """Records on which two replicas (as given by ``record_hashes``) disagree.

    Returns ``file``, ``offset``, ``left_bytes``, ``right_bytes`` and ``status``: ``altered``, or
    ``missing_left`` or ``missing_right`` if only the other replica has a record at that offset. Equal
    replicas give no rows, and so do two empty ones. Several records at one offset are compared as a list.

    Records hash into byte ranges of their file, these into wider ranges, files, groups of files and one
    root. If the roots agree, nothing else is read. If not, the audit descends from the root and at each
    level keeps only the children of nodes whose hashes differ. A range has a bounded number of records and
    a node a bounded number of children, so no task gets a whole file.
    """
    left, right = (cut_lineage(side) for side in (left, right))
    trees = [_tree(side) for side in (left, right)]
    levels = list(zip(*trees))
    suspects = None
    for ours, theirs in reversed(levels):
        if suspects is not None:
            ours, theirs = (t.join(suspects, "parent", "left_semi") for t in (ours, theirs))
        both = ours.join(theirs.select("node", F.col("hash").alias("other")), "node", "full")
        suspects = cut_lineage(both.where(~F.col("hash").eqNullSafe(F.col("other")))
                               .select(F.col("node").alias("parent")))
        if suspects.isEmpty():
            break
    ours, theirs = (side.withColumn("parent", _range(0)).join(suspects, "parent", "left_semi")
                    .groupBy("file", "offset").agg(F.sort_array(F.collect_list("hash")).alias(f"{name}_hash"),
                                                   F.sum("bytes").alias(f"{name}_bytes"))
                    for name, side in (("left", left), ("right", right)))
    found = ours.join(theirs, ["file", "offset"], "full")
    status = (F.when(F.col("left_hash").isNull(), "missing_left").when(F.col("right_hash").isNull(), "missing_right")
              .otherwise("altered"))
    return (found.where(~F.col("left_hash").eqNullSafe(F.col("right_hash")))
            .select("file", "offset", "left_bytes", "right_bytes", status.alias("status")))


def _range(level: int) -> Column:
    """Name of the tree node of a record at ``level``."""
    return F.struct(F.lit(level).alias("level"), F.col("file").alias("name"),
                    F.shiftright("offset", RANGE_BITS[level]).alias("place"))


def _tree(leaves: DataFrame) -> list[DataFrame]:
    """Nodes of each level, from the lowest ranges to the root: ``node``, ``parent``, ``place``, ``hash``."""
    def combined(rows: DataFrame, *keys: str) -> DataFrame:
        parts = F.transform(F.sort_array(F.collect_list(F.struct("order", "hash"))),
                            lambda p: F.concat(p.order.cast("string"), F.lit(" "), F.hex(p.hash)))
        return rows.groupBy(*keys).agg(F.unhex(F.sha2(F.array_join(parts, "\n"), 256)).alias("hash"))

    levels = []
    rows = leaves.withColumn("order", F.col("offset"))
    for level in range(len(RANGE_BITS)):
        node = combined(rows.withColumn("place", F.shiftright("offset", RANGE_BITS[level])), "file", "place")
        node = cut_lineage(node) if level == 0 else node
        start = F.shiftleft("place", RANGE_BITS[level])
        rows = node.select("file", start.alias("offset"), "hash", F.col("place").alias("order"))
        levels.append(rows.select(_range(level).alias("node"), "file", "offset", "hash"))
    whole = combined(rows, "file").withColumn("order", F.col("file"))
    group = F.pmod(F.xxhash64("file"), F.lit(FILE_GROUPS))
    groups = combined(whole.withColumn("group", group), "group").withColumn("order", F.col("group"))
    root = combined(groups.withColumn("all", F.lit(0)), "all")

    def named(level: int, name: Column, place: Column) -> Column:
        return F.struct(F.lit(level).alias("level"), name.alias("name"), place.cast("long").alias("place"))

    top = len(RANGE_BITS)
    no_name, zero = F.lit(None).cast("string"), F.lit(0)
    parents = [_range(i + 1) for i in range(top - 1)] + [named(top, F.col("file"), zero)]
    return [
        *(rows.select("node", parent.alias("parent"), "hash") for rows, parent in zip(levels, parents)),
        whole.select(named(top, F.col("file"), zero).alias("node"), named(top + 1, no_name, group).alias("parent"), "hash"),
        groups.select(named(top + 1, no_name, F.col("group")).alias("node"), named(top + 2, no_name, zero).alias("parent"),
                      "hash"),
        root.select(named(top + 2, no_name, zero).alias("node"), F.lit(None).alias("parent"), "hash"),
    ]
