"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///corpus hdfs:///out/packed

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Results are materialized
as Parquet in the shared directory between stages, so losing an executor recomputes at most part of one stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.llm import language, mixing, near_duplicates, packing, secret_scan
from logfold.llm.queries import split_documents, assign_round_robin_weights
from logfold.llm.tables import DOCUMENTS
from logfold.session import build_session, materialize
from logfold.sources.outputs import publish


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages learned from the labelled documents."""
    return language.filter_by_language(docs, language.train_identifier(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (at least 80% similarity on five-word shingles)."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute `n_chars`. No documents are dropped."""
    return secret_scan.redact_secrets(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Upsampled rows are exact copies with the same id."""
    sizes = mixing.compute_document_sizes(docs)
    return mixing.plan_mixture(sizes, assign_round_robin_weights(sizes)).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates, and pack the chunks and their token `ids` into 1,024-token sequences."""
    return packing.pack(split_documents(docs))


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in the directory `sf_dir`.

    Returns one row per chunk: doc_id, piece, start, length, ids, ids_crc32, sequence_id and offset.
    """
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument(
        "output_dir", help="table to publish, with one row per sequence"
    )
    args = parser.parse_args()
    publish(
        packing.assemble_sequences(
            run(build_session("corpus pipeline"), args.data_dir)
        ),
        args.output_dir,
    )


if __name__ == "__main__":
    main()
