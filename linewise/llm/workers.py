"""What encoders share: objects built once per Python worker, and files mapped by all workers of an executor."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.sources.scratch import new_run_dir


class PerWorker:
    """An object that each Python worker builds when it first needs it, from broadcast arguments."""

    built: dict[str, Any] = {}

    def __init__(self, spark: SparkSession, build: Callable, *args: Any):
        self.build, self.args, self.key = build, spark.sparkContext.broadcast(args), uuid.uuid4().hex

    def get(self) -> Any:
        if self.key not in self.built:
            self.built.clear()
            self.built[self.key] = self.build(*self.args.value)
        return self.built[self.key]


def share_file(spark: SparkSession, name: str, data: bytes) -> str:
    """Give every executor one copy of ``data`` as a file; :func:`shared_path` finds it by the returned name.

    The file goes through the shared checkpoint folder, so lost executors'
    successors get it too.
    """
    name = f"{name}-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{new_run_dir(spark, 'shared')}/{name}")
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    try:
        out.write(data)
    finally:
        out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def shared_path(name: str) -> str:
    return SparkFiles.get(name)


def look_up(data: np.ndarray, starts: np.ndarray, texts: np.ndarray, find: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]) -> pa.ListArray:
    """Token ids of texts that are cut into stretches, each distinct stretch looked up once.

    Stretches of UTF-8 ``data`` begin at ``starts``, whose last entry is the end, and texts
    at ``texts``, likewise; ``find`` gives the ids of distinct stretches in a row, and how many each has.
    """
    cut = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)])
    coded = cut.dictionary_encode()
    which = coded.indices.to_numpy()
    flat, sizes = find(coded.dictionary.to_pylist())
    lengths = sizes[which]
    done = np.concatenate([[0], np.cumsum(lengths)])
    ids = flat[np.repeat((np.cumsum(sizes) - sizes)[which] - done[:-1], lengths) + np.arange(done[-1])]
    return pa.ListArray.from_arrays(pa.array(done[np.searchsorted(starts, texts)], pa.int32()), pa.array(ids, pa.int32()))


def coded_digests(docs: DataFrame, coder: PerWorker, as_bytes: Callable[[pa.ListArray], list], group: int) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every row of ``docs(doc_id, text)``.

    ``as_bytes`` writes lists of ids as the bytes that are digested.  One step encodes and
    decodes ``group`` texts at a time, so that ids never leave the worker.
    """
    def digests(texts: pa.Array) -> pa.Array:
        own, sizes, of_ids, of_texts = coder.get(), [], [], []
        for i in range(0, len(texts), group):
            ids = own.encode_all(texts[i : i + group])
            sizes += np.diff(ids.offsets.to_numpy()).tolist()
            of_ids += [hashlib.sha256(b).hexdigest() for b in as_bytes(ids)]
            of_texts += [hashlib.sha256(t.encode()).hexdigest() for t in own.decode_all(ids).to_pylist()]
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_texts, pa.string())],
                                          ["n_tokens", "ids_sha256", "decoded_sha256"])

    kind = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", F.arrow_udf(digests, kind)(F.col("text").cast("string")).alias("coded")).select("doc_id", "coded.*")
