"""Named corpus jobs, each a function of (spark, folder with the input tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripintent.llm.archives import captures, page_of, read_records, write_archives
from tripintent.llm.contamination import contaminated, find_passages
from tripintent.llm.encode import tokenizer_path
from tripintent.llm.fill_middle import fill_in_middle, restored
from tripintent.llm.line_runs import drop_repeated_lines
from tripintent.llm.packing import pack
from tripintent.llm.phrases import collocations
from tripintent.llm.quality import COUNTS, fit_quality, judge_quality
from tripintent.llm.repeated_strings import remove_repeats
from tripintent.llm.simhash import hex_fingerprint, near_duplicates
from tripintent.llm.token_counts import count_tokens as count
from tripintent.llm.token_files import read_documents, write_token_files
from tripintent.llm.toxicity import fit_toxicity, held_out, score_toxicity
from tripintent.sources.storage import new_folder


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def token_files(spark: SparkSession, base: str) -> DataFrame:
    """Writes all documents to Arrow token files and reports each document as read back from them."""
    files = write_token_files(_table(spark, base, "documents"), tokenizer_path("byte_bpe_50k.json"),
                              new_folder(spark, "token-files"))
    return read_documents(spark, files)


def token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return count(_table(spark, base, "documents"), tokenizer_path("byte_bpe_50k.json"), limit=512)


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 4,096 tokens, with a checksum of its ids."""
    pieces = pack(_table(spark, base, "documents"), tokenizer_path("word_bpe_49k.json"), window=4096)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_passages(spark: SparkSession, base: str) -> DataFrame:
    """Words of each document inside 13-word benchmark passages, and whether they make it contaminated."""
    found = find_passages(_table(spark, base, "documents").select("doc_id", "text"), _table(spark, base, "benchmark"))
    names = F.array_join(F.array_sort("items"), ",")
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), contaminated().alias("contaminated"))


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether the quality rules keep it."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    found = judge_quality(docs, fit_quality(docs, _table(spark, base, "labels")))
    return found.select("row.doc_id", *COUNTS, "base_failed", "kept", "low_quality")


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    found = near_duplicates(_table(spark, base, "documents").select("doc_id", "text"), shingle=3, distance=2, columns=["doc_id"])
    return found.select("row.doc_id", hex_fingerprint(F.col("fingerprint")).alias("fingerprint"), "component_id")


def deduplicated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the runs of at least 50 words in whole lines that an earlier document has too."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, min_words=50).select("doc_id", "lines_removed", F.length("text").cast("long").alias("n_chars"), "text")


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document, learned from labelled documents that aren't held out."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    found = score_toxicity(docs, fit_toxicity(docs, _table(spark, base, "labels")))
    return found.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score",
                        (F.col("score") >= 0.3).cast("int").alias("predicted"), "spans")


def repeated_strings(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document lies in strings of 400 bytes that occur more than once, and what is left."""
    found = remove_repeats(_table(spark, base, "documents").select("doc_id", "text"), length=400)
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def filled_middles(spark: SparkSession, base: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, with digests of the output and the restored text."""
    found = fill_in_middle(_table(spark, base, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Writes all pages to web archives and reports each capture as read back and joined from its records."""
    files = write_archives(_table(spark, base, "pages"), new_folder(spark, "archives"))
    found = captures(read_records(spark, files, payloads=False))
    page = F.url_decode(F.regexp_extract("metadata.text", r"(?m)^page: (\S+)", 1)).cast("long")
    return found.select(page.alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
                        page_of(F.col("refers_to")).cast("long").alias("refers_to"))


def phrase_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 best phrases of two or three words in each language of the documents."""
    return collocations(_table(spark, base, "documents"))
