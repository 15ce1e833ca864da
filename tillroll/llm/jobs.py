"""Each operator of this package applied to the whole table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.centroids import cluster_vectors
from tillroll.llm.collocations import collocations
from tillroll.llm.decontamination import contamination_report
from tillroll.llm.fingerprints import exact_duplicates
from tillroll.llm.html_blocks import extract_pages
from tillroll.llm.language_id import predict_languages
from tillroll.llm.line_dedup import drop_repeated_lines
from tillroll.llm.line_quality import quality_scores
from tillroll.llm.ngram_join import near_duplicates
from tillroll.llm.pieces import encode, load_vocabulary
from tillroll.llm.secret_scan import secret_report
from tillroll.llm.sharding import shard_manifest


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, similarity of 85 % or more."""
    return near_duplicates(_read(spark, data_dir, "documents"), words=4, percent=85)


def consistent_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 16 shards, and its shard if there were 17."""
    return shard_manifest(_read(spark, data_dir, "documents"), shards=16)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that differ in white space at most, and the one of each that stays."""
    return exact_duplicates(_read(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies inside 13-word windows of the benchmark."""
    return contamination_report(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of credentials in every document."""
    return secret_report(_read(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones."""
    return quality_scores(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"))


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, its three next best segmentations, and whether decoding restores the text."""
    encoded = encode(_read(spark, data_dir, "documents"), load_vocabulary(), nbest=4)
    return encoded.select("doc.doc_id", "ids", "score", "others", "restored")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    return extract_pages(_read(spark, data_dir, "pages"))


def unique_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, with one occurrence left of every line that is not blank."""
    return drop_repeated_lines(_read(spark, data_dir, "documents"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose parts occur apart most rarely."""
    return collocations(_read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the others."""
    return predict_languages(_read(spark, data_dir, "documents"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of all embedding vectors, after ten rounds."""
    return cluster_vectors(_read(spark, data_dir, "embeddings"))
