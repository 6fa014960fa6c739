"""Raw documents to training tokens: the stages a text corpus goes through, in order.

Documents of poor quality, all but one of near-identical documents and those
that hold benchmark questions go; secrets are cut out of the rest, which are
then encoded.  Each stage reads what the stage before it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm import quality
from linewise.llm.byte_pairs import coder, encode_texts, read_config
from linewise.llm.credentials import scan_secrets
from linewise.llm.decontamination import contaminated_documents
from linewise.llm.near_duplicates import near_duplicate_groups
from linewise.llm.storage import RunFolder
from linewise.sources.tables import load_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier passes."""
    scored = quality.quality_scores(docs, load_table(spark, data_dir, "labels"))
    return scored.where(F.col("quality_score") >= quality.THRESHOLD).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its shingles, and all others; rows without id stay."""
    copies = near_duplicate_groups(docs, percent=80).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark questions."""
    leaks = contaminated_documents(docs, load_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, each secret replaced by a note of its kind; ``n_chars`` follows the new text."""
    clean = scan_secrets(docs).withColumn("text", F.col("secrets.redacted"))
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document."""
    config = read_config(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return encode_texts(docs, coder(docs, config)).select(
        "doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", remove_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the encoded documents."""
    folder = RunFolder(spark, "corpus")
    docs = load_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = folder.keep(name.replace(" ", "-"), stage(spark, docs, data_dir))
    return docs
