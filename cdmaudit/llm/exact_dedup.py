"""Exact duplicates by an extendible-hash index that lies in shared files.

Texts are equal when they are identical after deleting ASCII white space.  A 64-bit key of the
normalised text picks its bucket: a directory over the leading key bits doubles as long as a bucket
is overfull, and owner tasks, each with a range of neighbouring buckets, chain the texts of equal
keys and compare them byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdmaudit.llm.scratch import Scratch

SPACES = " \t\n\x0b\x0c\r"
DIRECTORY_BITS = 16


def normalised(text: Column) -> Column:
    """The text without ASCII white space; NULL counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), SPACES, "")


def _number_rows(digests: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Number the rows of an input block; ``slot`` is the number of the first row with that digest.

    A block with many copies of one text so sends the text to its owner once.
    """
    first: dict[bytes, int] = {}
    row = TaskContext.get().partitionId() << 40
    for batch in digests:
        rows = range(row, row + len(batch))
        yield pd.DataFrame({"row": rows, "slot": [first.setdefault(d, r) for d, r in zip(batch, rows)]})
        row += len(batch)


def grow_directory(sizes: np.ndarray, bucket_bytes: int) -> np.ndarray:
    """Depth of the bucket that each directory entry points to.

    ``sizes`` holds the bytes under each prefix of the longest allowed directory.  Starting from one
    bucket, every overfull bucket splits by its next key bit.
    """
    bits = int(np.log2(len(sizes)))
    depth = np.zeros(len(sizes), dtype=np.int64)
    for level in range(bits):
        overfull = sizes.reshape(1 << level, -1).sum(axis=1) > bucket_bytes
        depth += np.repeat(overfull, len(sizes) >> level)
    return depth


def _directory(slots: DataFrame, bucket_bytes: int) -> tuple[DataFrame, int]:
    """Bucket and owner of each key prefix; a table of at most 2 ** DIRECTORY_BITS rows."""
    sizes = np.zeros(1 << DIRECTORY_BITS, dtype=np.int64)
    for prefix, size in slots.groupBy("prefix").agg(F.sum(F.col("bytes") + 1)).collect():
        sizes[prefix] = size
    depth = grow_directory(sizes, bucket_bytes)
    prefixes = np.arange(len(sizes))
    bucket = prefixes >> (DIRECTORY_BITS - depth) << (DIRECTORY_BITS - depth)
    before = np.concatenate([[0], np.cumsum(sizes)[:-1]])[bucket]
    table = pd.DataFrame({"prefix": prefixes, "bucket": bucket, "owner": before // bucket_bytes})[sizes > 0]
    table["owner"] = table["owner"].rank(method="dense").astype(int) - 1  # no owners without a bucket
    return slots.sparkSession.createDataFrame(table, "prefix int, bucket int, owner int"), max(1, table["owner"].nunique())


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each text, sorted by key, the slot of the first equal text under the same key."""
    key, chain = None, []
    for batch in batches:
        texts, slots, same = batch.column("text"), batch.column("slot").to_pylist(), []
        for i, k in enumerate(batch.column("key").to_pylist()):
            if k != key:
                key, chain = k, [(texts[i], slots[i])]
                same.append(slots[i])
                continue
            text = texts[i].as_py()
            found = next((slot for other, slot in chain if other.as_py() == text), None)
            if found is None:
                found = slots[i]
                chain.append((texts[i], found))
            same.append(found)
        columns = [batch.column("bucket"), batch.column("key"), batch.column("slot"), pa.array(same, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["bucket", "key", "slot", "text_slot"])
        if chain:  # keep the texts of the open key only, not the batch that they came in
            chain = [(pa.scalar(text.as_py()), slot) for text, slot in chain]


def group_copies(docs: DataFrame, bucket_bytes: int = 64 << 20) -> DataFrame:
    """Every row of ``docs`` with its group of equal texts.

    ``docs`` needs ``doc_id`` and ``text`` and may have any other columns.  Returns ``doc`` (the
    whole row as a struct, so no column name can clash), ``text_sha256``, ``group_size``, ``keep_id``
    and ``kept``.  Of equal texts, the row with the most characters stays, then the smallest
    ``doc_id`` (NULL last), then one of the rows that are equal in both.  NULL texts count as empty,
    and all empty texts are one group.  ``bucket_bytes`` is the text that a bucket holds before it
    splits; copies of one text can't be split, but reach the bucket once per input block only.
    """
    scratch = Scratch(docs.sparkSession, "exact-dedup")
    plain = normalised(F.col("doc.text"))
    numbers = F.pandas_udf(_number_rows, "row long, slot long")
    rows = (
        docs.select(F.struct("*").alias("doc"))
        .withColumns({"text_sha256": F.sha2(plain, 256), "key": F.xxhash64(plain), "bytes": F.octet_length(plain)})
        .withColumn("place", numbers("text_sha256"))
        .select("doc", "text_sha256", "key", "bytes", "place.row", "place.slot")
    )
    rows = scratch.save(rows, "rows")

    prefix = F.shiftrightunsigned("key", 64 - DIRECTORY_BITS).cast("int").alias("prefix")
    slots = rows.where("row = slot")
    directory, owners = _directory(slots.select(prefix, "bytes"), bucket_bytes)
    index = (
        slots.select(prefix, "key", "slot", plain.alias("text"))
        .join(F.broadcast(directory), "prefix")
        .repartitionById(owners, "owner")
        .select("bucket", "key", "slot", "text")
        .sortWithinPartitions("bucket", "key", "slot")
        .mapInArrow(_chain, "bucket int, key long, slot long, text_slot long")
    )
    index = scratch.save(index, "index").select("slot", "text_slot")

    chars = F.length(F.coalesce("doc.text", F.lit("")))
    best = F.struct(chars.alias("chars"), F.bitwise_not("doc.doc_id").alias("id"), F.bitwise_not("row").alias("row"))
    in_block = rows.groupBy("slot").agg(F.count(F.lit(1)).alias("n"), F.max(best).alias("best"))
    groups = in_block.join(index, "slot").groupBy("text_slot").agg(F.sum("n").alias("group_size"), F.max("best").alias("best"))
    groups = index.join(groups, "text_slot").select("slot", "group_size", "best")
    return rows.join(groups, "slot").select(
        "doc",
        "text_sha256",
        "group_size",
        F.bitwise_not("best.id").alias("keep_id"),
        (F.col("row") == F.bitwise_not("best.row")).alias("kept"),
    )


def drop_copies(docs: DataFrame, bucket_bytes: int = 64 << 20) -> DataFrame:
    """One row of each group of equal texts, with the columns of ``docs``; see ``group_copies``."""
    return group_copies(docs, bucket_bytes).where("kept").select("doc.*")
