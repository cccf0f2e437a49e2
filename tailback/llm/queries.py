"""Queries that run the text operators on a data directory's tables with default parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.llm import corpus, quality
from tailback.llm.decontamination import detect_contamination
from tailback.llm.html_templates import infer_templates, extract_main_text
from tailback.llm.licenses import scan_licenses
from tailback.llm.line_dedup import remove_repeated_runs
from tailback.llm.packing import pack, explode_pieces
from tailback.llm.simhash import find_near_duplicate_groups
from tailback.llm.url_filter import ALLOW, BLOCK, classify_urls, mine_rules
from tailback.sources.tables import create_small_dataframe

# Static URL rules as (host, path prefix, verdict).
LISTED_URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark item, if any, each document quotes or paraphrases."""
    return detect_contamination(
        corpus.documents(spark, data_dir), corpus.benchmark(spark, data_dir)
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing its host's template boilerplate."""
    pages = corpus.pages(spark, data_dir)
    return extract_main_text(pages, infer_templates(pages)).drop("html")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's signals and whether it passes its language's calibrated rules."""
    docs = corpus.documents(spark, data_dir)
    calibration = quality.calibrate_cutoffs(
        quality.join_quality_labels(docs, corpus.labels(spark, data_dir))
    )
    return quality.evaluate_quality(docs, calibration).drop(
        "text", "lang", "source", "n_chars"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum."""
    pieces = explode_pieces(pack(corpus.documents(spark, data_dir)))
    crc = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences that each document names or quotes."""
    scanned = scan_licenses(corpus.documents(spark, data_dir))
    return scanned.select("doc_id", "license", "dice", "licenses")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the lowest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(corpus.documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using static rules and rules mined from labels joined on page id."""
    pages = corpus.pages(spark, data_dir).select("page_id", "url")
    should_block = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labels = (
        corpus.labels(spark, data_dir)
        .select("doc_id", should_block)
        .toDF("page_id", "blocked")
    )
    static_rules = create_small_dataframe(
        spark, LISTED_URL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(
        pages, static_rules, mine_rules(pages.join(labels, "page_id"))
    ).drop("url")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that occur earlier in the corpus."""
    docs = corpus.documents(spark, data_dir)
    return remove_repeated_runs(docs.select("doc_id", "text"))
