"""From raw documents to packed training sequences.

    spark-submit --py-files tillmart.zip corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

The corpus folder contains the Parquet tables ``documents``, ``labels`` and ``benchmark``. Each
stage consumes the full output of the previous one, and all but the last preserve the input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.llm.decontamination import drop_contaminated
from tillmart.llm.near_duplicates import drop_near_duplicates
from tillmart.llm.packing import pack_documents
from tillmart.llm.passages import remove_repeated_passages
from tillmart.llm.queries import read_table, toxicity_model
from tillmart.llm.tokenizer import Tokenizer
from tillmart.llm.toxicity import drop_toxic
from tillmart.session import Scratch, build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table.

    Each row is classified on its text alone. Null text is treated as empty.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group (80% Jaccard on five-word shingles).

    Duplicate ids are reduced to one row. Rows with a null id or no words pass through ungrouped.
    """
    return drop_near_duplicates(docs)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of passages of 50 or more words, and drop documents left empty.

    ``n_chars`` is recomputed when the text changes. Rows with a null id, or whose text was already
    null or empty, are kept.
    """
    # Nest the other columns in a struct to avoid name collisions with the operator's columns.
    passthrough = F.struct("*").dropFields("text").alias("others")
    deduped_df = remove_repeated_passages(docs.select("doc_id", "text", passthrough))
    is_modified = F.col("n_removed_words") > 0
    columns = {name: F.col("others")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(is_modified, length).otherwise(columns["n_chars"])
    deduped_df = deduped_df.filter(~is_modified | (F.col("text") != ""))
    return deduped_df.select(*(column.alias(name) for name, column in columns.items()))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Each row is checked on its text alone. Rows with null or empty text are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, pack the pieces into 2048-token sequences and add per-piece checksums.

    Null or empty text produces only the EOS token.
    """
    return pack_documents(docs, Tokenizer.load()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeats),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with Scratch(spark, "corpus") as scratch:
        for _, stage in filter_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        # Packing materializes its own pieces, so its result stays valid after scratch cleanup.
        return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="the folder of the input tables")
    parser.add_argument("output", help="a new folder for the packed pieces, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
