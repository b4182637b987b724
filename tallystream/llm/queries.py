"""Each operator over a whole table: ``(spark, tables_dir)`` to a DataFrame of ids and digests."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.balanced_ring import assign_shards
from tallystream.llm.cover_tree import largest_products
from tallystream.llm.language import fit_languages, label_languages
from tallystream.llm.lexical_search import search_texts
from tallystream.llm.mixing import form_of, sample_mixture, word_count
from tallystream.llm.permutation_index import nearest_vectors
from tallystream.llm.quality import QualityModel, fit_quality, score_quality
from tallystream.llm.subwords import decode_pieces, encode_sampled
from tallystream.llm.token_alignment import align_tokens, count_links, vocabulary_size
from tallystream.llm.token_counts import count_tokens
from tallystream.llm.token_shards import read_documents, write_shards
from tallystream.llm.vector_blocks import finite
from tallystream.llm.web_archive import read_archives, write_archives
from tallystream.session import new_run_dir

CONTEXT_TOKENS = 4096
SHARDS = 24
ACCEPTED_QUALITY = 0.3


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A public tokenizer's file, by default from the folder that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def _held_out(parts: int, part: int):
    """Whether the document's id puts it into one part of several, for tests on unseen documents."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def quality_model(spark: SparkSession, tables_dir: str) -> QualityModel:
    """Fitted on labelled documents that are not held out."""
    labels = _table(spark, tables_dir, "labels").select("doc_id", "quality").where(~_held_out(5, 0))
    return fit_quality(_table(spark, tables_dir, "documents").select("doc_id", "text").join(labels, "doc_id"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: held_out, score from 0 to 1, and whether the score says good (1) or bad (0)."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, quality_model(spark, tables_dir))
    return scored.select("doc_id", _held_out(5, 0).alias("held_out"), "score",
                         (F.col("score") >= ACCEPTED_QUALITY).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: held_out, its main language, the share of letters in it, and the spans by language."""
    docs = _table(spark, tables_dir, "documents")
    model = fit_languages(docs.where(~_held_out(4, 2)))
    found = label_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score", "lang_spans")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: bytes, tokens, and whether it exceeds a context of 4,096 tokens."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = count_tokens(docs, tokenizer_file("piece_bpe_32k.model"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


#: Wanted shares of tokens; attributes may add up to anything.
LANGUAGE_TARGETS = {"en": 50, "de": 20, "fr": 20, "es": 10}
FORM_TARGETS = {"note": 10, "article": 45, "long read": 45}


def mixed_documents(docs: DataFrame) -> DataFrame:
    """Documents sampled to the language and form targets and to equal shares of the twenty sources."""
    attributes = {"source": F.col("source"), "lang": F.col("lang"), "form": form_of(F.col("text"))}
    targets = {"source": {f"src{i}": 1 for i in range(20)}, "lang": LANGUAGE_TARGETS, "form": FORM_TARGETS}
    return sample_mixture(docs, attributes, targets, word_count(F.col("text")))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a training mixture, with the chance that each had to be sampled."""
    mixed = mixed_documents(_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "source", "lang", form_of(F.col("text")).alias("form"),
                        word_count(F.col("text")).alias("n_words"), "chance")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: size, text checksum, shard and slot; shards hold equally many rows, give or take one."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(docs, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def sampled_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the ids of a sampled segmentation, their number, and whether they decode to the text."""
    model = tokenizer_file("piece_bpe_32k.model")
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = decode_pieces(encode_sampled(docs, model), model)
    return decoded.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"),
                          (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("lossless"))


def token_shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token shards and read each back by its key: first id, ids, checksum."""
    folder = new_run_dir(spark, "token-shards")
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    write_shards(docs, tokenizer_file("byte_bpe_50k.json").decode(), folder)
    return read_documents(spark, folder).withColumnRenamed("key", "doc_id")


def largest_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every 50th vector, in steps of 1/256, the five others of largest inner product."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    vectors = _table(spark, tables_dir, "embeddings").where(finite(F.col("embedding"))).select(
        "vec_id", steps.alias("embedding"))
    found = largest_products(vectors, F.col("vec_id") % 50 == 0, 5)
    return found.withColumn("score", F.col("score").cast("long"))


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every 100th vector, its ten nearest others as the permutation index finds them."""
    return nearest_vectors(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, 10)


def token_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how two tokenizers' tokens of it align, a digest of the groups, and how common its links are."""
    a = tokenizer_file("byte_bpe_50k.json").decode()
    docs = _table(spark, tables_dir, "documents")
    aligned = align_tokens(docs, a, tokenizer_file("piece_bpe_32k.model")).withColumnRenamed("key", "doc_id")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    counted = count_links(aligned.withColumn("groups_sha256", digest), vocabulary_size(a))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every benchmark item, the twenty documents whose words match it best."""
    found = search_texts(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), 20)
    return found.select(F.col("item").alias("item_id"), "rank", F.col("key").alias("doc_id"), "score")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives and read every record back: its type, and the size and digest of its payload."""
    folder, pages = new_run_dir(spark, "web-archives"), _table(spark, tables_dir, "pages")
    write_archives(pages, folder)
    kind = pages.schema["page_id"].dataType
    return read_archives(spark, folder, with_payload=False).select(
        F.col("key").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"))
