"""Queries that run the corpus operators on a folder of Parquet tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.llm.decontamination import flag_contaminated
from tillmart.llm.frames import select_id_and_text
from tillmart.llm.licenses import scan_licenses
from tillmart.llm.minhash import MinHash
from tillmart.llm.near_duplicates import near_duplicate_groups
from tillmart.llm.packing import pack_documents
from tillmart.llm.passages import remove_repeated_passages
from tillmart.llm.repetition import measure_repetition
from tillmart.llm.sharding import assign_shards
from tillmart.llm.token_files import read_token_files, write_token_files
from tillmart.llm.tokenizer import Tokenizer
from tillmart.llm.toxicity import ToxicityModel, train_toxicity
from tillmart.session import new_work_dir

SHARDS = 8


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from a corpus folder, such as ``documents``, ``labels`` or ``benchmark``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out to test the toxicity model."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    train_labels = read_table(spark, folder, "labels").filter(~is_held_out())
    return train_toxicity(read_table(spark, folder, "documents"), train_labels)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity over five-word shingles."""
    return near_duplicate_groups(
        read_table(spark, folder, "documents"), MinHash(percent=85)
    )


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the common licenses declared in each document."""
    return scan_licenses(read_table(spark, folder, "documents"))


def token_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the corpus to token files and read back each document's position and checksum."""
    output_dir = new_work_dir(spark, "token-files")
    write_token_files(
        read_table(spark, folder, "documents"), output_dir, Tokenizer.load()
    )
    exported = read_token_files(spark, output_dir)
    return exported.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark items, verbatim or with substituted values."""
    return flag_contaminated(
        *(read_table(spark, folder, t) for t in ("documents", "benchmark"))
    )


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    score = toxicity_model(spark, folder).score(F.col("text"))
    scored = select_id_and_text(read_table(spark, folder, "documents")).select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words that already occurred earlier in the corpus."""
    return remove_repeated_passages(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's repetition metrics and whether it passes the quality filter."""
    return measure_repetition(read_table(spark, folder, "documents"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    pieces = pack_documents(read_table(spark, folder, "documents"), Tokenizer.load())
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle documents into eight shards and return each one's size, checksum, shard and slot.

    ``law`` indicates that shards are balanced by row count. Adding a shard reassigns all rows under
    this strategy, so ``grown_shard`` cannot be guaranteed and is left null.
    """
    text = F.coalesce("text", F.lit(""))
    return assign_shards(read_table(spark, folder, "documents"), SHARDS).select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )
