"""Token sequences written in training order, as binary shards of fixed-stride records.

Every sequence has a number; a keyed Feistel network permutes the numbers, walking
on along its cycle while it lands beyond the last one.  The result is the
sequence's global slot: a shuffle of the whole corpus that needs no sort by random
keys and that anyone with the key can compute again.  Slots are dealt in
ranges to shards, and a record's place in its shard follows from its slot, so
training reads on from any step with one seek.

A record is ``length`` token ids, little-endian and two bytes each where the
vocabulary fits, four otherwise, and a line end.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.llm.piece_pairs import coder, encode_texts
from linewise.llm.shingles import mix
from linewise.llm.storage import RunFolder, shuffles_cleaned
from linewise.sources.tables import load_table

LENGTH = 512
SHARD_RECORDS = 4096
#: Parts in which the shards are written.
PARTS = 4
#: Fills the last sequence of a text; the id that ends a text.
PADDING = 2


def slots(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """The slot of each of ``numbers``, by a permutation of ``0 .. total - 1`` that ``key`` selects."""
    half = np.uint64(max(1, (max(1, total - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = numbers.astype(np.uint64)
    beyond = np.ones(len(out), bool)
    while beyond.any():
        left, right = out[beyond] >> half, out[beyond] & mask
        for turn in range(6):
            salt = mix(np.array([key * 64 + turn], np.uint64))
            left, right = right, left ^ (mix(right ^ salt) & mask)
        out[beyond] = left << half | right
        beyond = out >= total
    return out.astype(np.int64)


@dataclass(frozen=True)
class Shards:
    """Where the records of one run are, and how they are laid out."""

    path: str
    total: int
    length: int
    shard_records: int
    width: int

    @property
    def stride(self) -> int:
        return self.length * self.width + 1

    def read(self, spark: SparkSession, first: int, last: int) -> DataFrame:
        """``(slot, record)`` of the slots from ``first`` to before ``last``, the record as bytes."""
        shards = range(first // self.shard_records, -(-last // self.shard_records))
        files = spark.read.format("binaryFile").load([f"{self.path}/shard={s}" for s in shards])
        shard = F.regexp_extract("path", r"shard=(\d+)", 1).cast("long")
        at = F.explode(F.sequence(F.lit(0), (F.col("length") / self.stride).cast("int") - 1))
        rows = files.select(shard.alias("shard"), "content", at.alias("i"))
        return rows.select((F.col("shard") * self.shard_records + F.col("i")).alias("slot"), F.substring(
            "content", F.col("i") * self.stride + 1, F.lit(self.stride - 1)).alias("record")).where(f"slot >= {first} AND slot < {last}")


def write_training_order(
    tokens: DataFrame, folder: RunFolder, key: int = 1, length: int = LENGTH, shard_records: int = SHARD_RECORDS,
    padding: int = PADDING, vocabulary: int = 1 << 16,
) -> tuple[DataFrame, Shards]:
    """Write the ids of ``tokens(doc_id, token_ids)`` and return where each sequence went.

    Each row's ids are cut into sequences of ``length``, the last one filled with
    ``padding``; rows without tokens have none.  The result has one row per
    sequence: ``doc_id``, ``part`` (from 0), ``n_tokens`` without padding, ``slot``,
    ``shard`` and ``offset`` in bytes.  Ids take two bytes each if all of ``vocabulary`` fit, else four.  Repeated rows are written as often as they occur.
    """
    spark, width = tokens.sparkSession, 2 if vocabulary <= 1 << 16 else 4

    def sequences(lists: pa.Array) -> pa.Array:
        """The sequences of each list, as bytes; the last one ends with the list."""
        ids, sizes = lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        if ids.max(initial=0) >= vocabulary:
            raise ValueError(f"token id {ids.max()} is not below the vocabulary's size {vocabulary}")
        parts = -(-sizes // length)
        stops = np.append(0, np.cumsum(parts))
        part = np.arange(stops[-1]) - np.repeat(stops[:-1], parts) + 1
        ends = np.repeat(np.cumsum(sizes) - sizes, parts) + np.minimum(part * length, np.repeat(sizes, parts))
        ends = pa.array(np.append(0, ends * width).astype(np.int32))
        cut = pa.Array.from_buffers(pa.binary(), stops[-1], [None, ends.buffers()[1], pa.py_buffer(ids.astype(f"<u{width}"))])
        return pa.ListArray.from_arrays(pa.array(stops.astype(np.int32)), cut)

    # The ids are cut where they are made, so that they leave the worker only once and packed.  A plain explode
    # implies a filter, for which Spark would encode the texts twice.
    cut = tokens.select("doc_id", F.posexplode_outer(F.arrow_udf(sequences, "array<binary>")("token_ids")).alias("part", "ids")).where(
        "part IS NOT NULL").select("doc_id", "part", F.floor(F.octet_length("ids") / width).cast("int").alias("n_tokens"), "ids")
    kept = folder.keep("sequences", cut, compression="zstd").withColumns({"file": F.col("_metadata.file_path"), "row": F.col("_metadata.row_index")})

    # A sequence's number: the rows of all files before its own, and its row in the file.
    files = kept.groupBy("file").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    files = folder.keep("files", files.select("file", "rows", F.coalesce(before, F.lit(0)).alias("before")))
    total = files.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    numbered = kept.join(F.broadcast(files.drop("rows")), "file")  # one row per file
    slot = F.arrow_udf(lambda n: pa.array(slots(n.to_numpy(zero_copy_only=False), total, key)), "long")
    placed = numbered.withColumn("slot", slot(F.col("before") + F.col("row"))).withColumn("shard", F.floor(F.col("slot") / shard_records))
    shards = Shards(f"{folder.path}/shards", total, length, shard_records, width)

    # The shards are written a part at a time, so that only a part of the sequences is on disk a third time, in a shuffle.
    count = -(-total // shard_records)
    cuts = sorted({count * i // PARTS for i in range(PARTS + 1)})
    record = F.rpad("ids", F.lit(length * width), F.lit(padding.to_bytes(width, "little")))
    with shuffles_cleaned(spark):
        for first, last in zip(cuts, cuts[1:]):
            part = placed.select("shard", "slot", "ids").where((F.col("shard") >= first) & (F.col("shard") < last))
            dealt = part.repartitionById(last - first, (F.col("shard") - first).cast("int")).sortWithinPartitions("shard", "slot")
            # The text writer puts out the bytes as they are, each record followed by a line end.
            dealt.select("shard", record.cast("string")).write.partitionBy("shard").mode("append").text(shards.path)
    index = placed.select("doc_id", "part", "n_tokens", "slot", "shard", ((F.col("slot") % shard_records) * shards.stride).alias("offset"))
    return index, shards


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token sequences in training order; one row per sequence with its place."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text").where("text <> ''")
    pieces = coder(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return write_training_order(encode_texts(docs, pieces).select("doc_id", "token_ids"), RunFolder(spark, "training-order"))[0]
