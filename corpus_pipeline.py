"""Pipeline that converts raw documents to token ids in training order.

Each stage consumes the output of the previous one. All stages except the last preserve the input
columns, including any extra ones, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentlab.llm import bpe
from segmentlab.llm.frames import materialise
from segmentlab.llm.jaccard import drop_near_duplicates
from segmentlab.llm.jobs import (
    BYTE_VOCABULARY,
    plan_curriculum,
    read_corpus,
    vocabulary_path,
)
from segmentlab.llm.language import LanguageModel
from segmentlab.llm.mixing import training_order_key
from segmentlab.llm.substrings import deduplicate_text
from segmentlab.sources.storage import create_scratch_folder, temporary_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with at least half their text in one of the languages labelled in ``lang``.

    Rows whose text is null or contains no letters are dropped. Unlabelled rows are classified like
    any other, but if no row has a label there are no known languages and all rows are dropped.
    """
    return LanguageModel.fit(docs).keep_recognised(docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the first.

    Duplicate rows are reduced to one. Null ids sort last, and texts with no words are never
    treated as near-duplicates.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words found in an earlier document and recompute ``n_chars``.

    No rows are dropped, and null texts remain null.
    """
    return deduplicate_text(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice according to the curriculum, in training order.

    A null source is treated as a separate source, duplicate rows count once, and texts with no
    words are dropped.
    """
    return plan_curriculum(docs).arrange(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with byte-level BPE.

    Returns ``doc_id``, ``lang``, ``source``, ``training_order``, ``ids`` and ``n_tokens``. Null
    texts produce no tokens, and duplicate rows are encoded independently.
    """
    input_df = docs.select(
        "doc_id", "lang", "source", training_order_key().alias("training_order"), "text"
    )
    encoded_df = bpe.encode(input_df, vocabulary_path(BYTE_VOCABULARY)).drop("text")
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with temporary_folder(spark) as work_dir:
        for stage in intermediate_stages:
            docs = materialise(work_dir, stage(spark, docs, sf_dir))
        return materialise(
            create_scratch_folder(spark), final_stage(spark, docs, sf_dir)
        )
