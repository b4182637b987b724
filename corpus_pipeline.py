"""From raw documents to the training corpus: filter, remove near copies, mix and encode.

``STAGES`` lists each stage's name and function. A function takes the session, the documents that the
stage before it kept, and the folder of the other tables; all but the last return the same columns as
the documents have. ``run`` writes every stage's result below ``spark.checkpoint.dir`` and hands the
written table on, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm import queries
from tallystream.llm.language import UNDETERMINED, fit_languages, label_languages
from tallystream.llm.near_copies import near_copy_groups
from tallystream.llm.quality import score_quality
from tallystream.llm.subwords import encode_sampled
from tallystream.llm.text_batches import free_name
from tallystream.session import new_run_dir

#: A document stays if its main language has at least this share of its letters.
MAIN_LANGUAGE_SHARE = 0.5


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that compress like those labelled bad.

    Null and empty texts get the score of a text without any measure, and stay or go by it like others.
    """
    score = free_name(docs, "_quality")
    scored = score_quality(docs, queries.quality_model(spark, sf_dir), output=score)
    return scored.where(F.col(score) >= queries.ACCEPTED_QUALITY).select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a main language, and give the others the language found.

    Null and empty texts and those without letters have no language and go.
    """
    language, share, spans = (free_name(docs, name) for name in ("_language", "_share", "_spans"))
    found = label_languages(docs, fit_languages(docs), language=language, score=share, spans=spans)
    kept = found.where((F.col(language) != UNDETERMINED) & (F.col(share) >= MAIN_LANGUAGE_SHARE))
    return kept.withColumn("lang", F.col(language)).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id of every group of near copies.

    Rows are told apart by a number of their own: one row of a group stays even if its copies share an id,
    and a null id, which comes after all others, is no reason to drop a row.
    """
    folder, row = new_run_dir(spark, "numbered"), free_name(docs, "_row")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(f"{folder}/rows")
    numbered = spark.read.parquet(f"{folder}/rows")
    groups = near_copy_groups(numbered, row).select(row, "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))
    kept = groups.join(numbered.select(row, "doc_id"), row).groupBy("component_id").agg(first[row].alias(row))
    return numbered.join(kept, row, "left_semi").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the documents to the target shares of sources, languages and forms.

    Documents without words weigh nothing in any share and go.
    """
    return queries.mixed_documents(docs).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training examples: document, source, language and sampled piece ids, none for null and empty texts."""
    pieces = encode_sampled(docs, queries.tokenizer_file("piece_bpe_32k.model"))
    return pieces.select("doc_id", "source", "lang", "piece_ids")


STAGES = [
    ("quality classifier", good_quality),
    ("language ID", known_language),
    ("n-gram Jaccard join", without_near_copies),
    ("mixing sources to target weights", mixed_sources),
    ("SentencePiece encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
