"""Clean raw documents and pack them into training sequences.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER [--pad-id ID]

DATA_FOLDER contains ``documents.parquet``, plus ``labels.parquet`` to train the toxicity lexicon.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bricktape.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from bricktape.llm.packing import pack_documents, build_padded_sequences
from bricktape.llm.queries import train_toxicity_lexicon, read_table
from bricktape.llm.repeated_passages import remove_repeated_passages
from bricktape.llm.toxicity import drop_toxic
from bricktape.session import build_session
from bricktape.storage.scratch import Workspace


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    return drop_toxic(docs, train_toxicity_lexicon(spark, sf_dir))


def one_of_each_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    deduplicated = remove_repeated_passages(docs, min_bytes=50)
    return deduplicated.withColumn("n_chars", F.length("text").cast("long"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs, end_id=1, window=2048)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_duplicates", one_of_each_near_duplicate),
    ("repeated_passages", without_repeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, materializing the results between stages."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return workspace.result(last_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Pack cleaned documents into training sequences."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    parser.add_argument(
        "--pad-id", type=int, help="write whole sequences, padded with this id"
    )
    args = parser.parse_args()
    packed = run(build_session(), args.data)
    if args.pad_id is not None:
        packed = build_padded_sequences(packed, pad_id=args.pad_id)
    packed.write.parquet(args.output)


if __name__ == "__main__":
    main()
