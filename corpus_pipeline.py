"""Pipeline that converts raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR RESULT_DIR

Each stage takes the SparkSession, the previous stage's output, and the data directory containing
the labels and benchmark tables. All stages except the last preserve their input columns, including
arbitrary extra columns. All columns are nullable, texts are processed without truncation, and
empty input produces empty output.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.llm import corpus, quality
from tailback.llm.decontamination import decontaminate
from tailback.llm.line_dedup import without_repeated_runs
from tailback.llm.packing import pack, explode_pieces
from tailback.llm.simhash import drop_near_duplicates
from tailback.session import build_session, new_work_folder
from tailback.sources.batches import BatchLog


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the base rules and per-language cutoffs calibrated on the labels.

    Null and empty texts are dropped. A null language is treated as a separate language, cutoffs are
    inclusive, and duplicate rows are either all kept or all dropped.
    """
    holdout = quality.join_quality_labels(docs, corpus.labels(spark, sf_dir))
    return quality.keep_good(docs, quality.calibrate_cutoffs(holdout))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of consecutive lines and drop documents that become empty as a result.

    The first occurrence is kept, ordered by id with nulls last. Duplicate rows count as one
    document and are all retained, as are texts that were already null or empty. `n_chars` is
    recomputed.
    """
    return without_repeated_runs(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per group of near duplicates.

    Exactly one row is kept for the lowest id (nulls last), even if that row is duplicated. Null and
    empty texts form a single group.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote or paraphrase a benchmark item.

    Each row is evaluated on its own text, regardless of id. Null and empty texts are kept.
    """
    return decontaminate(docs, corpus.benchmark(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document piece, with its sequence and offset in that sequence.

    All rows are packed, including those with null or duplicate ids. A null or empty text produces
    only the end-of-document token.
    """
    return explode_pieces(pack(docs))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, result_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each stage's output as Parquet.

    Output goes to `result_dir`, which defaults to a new directory under the shared folder. Stages
    with existing output are skipped, so an interrupted run resumes where it stopped.
    """
    batch_log = BatchLog(spark, result_dir or new_work_folder(spark, "corpus"))
    docs = corpus.documents(spark, sf_dir)
    for name, stage in STAGES:
        if name not in batch_log.names():
            batch_log.add_once(name, stage(spark, docs, sf_dir))
        docs = spark.read.parquet(batch_log.folders()[batch_log.names().index(name)])
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and print each stage's row count and output path."""
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument(
        "result_dir", help="a new folder, or that of a stopped run on these data"
    )
    arguments = parser.parse_args(argv)
    spark = build_session("corpus pipeline")
    run(spark, arguments.data_dir, arguments.result_dir)
    for folder in BatchLog(spark, arguments.result_dir).folders():
        print(f"{spark.read.parquet(folder).count():>15,} rows in {folder}")


if __name__ == "__main__":
    main()
