"""Jobs that apply the corpus operators to the tables in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentlab.llm import bpe
from segmentlab.llm.embeddings import cosine_components
from segmentlab.llm.encoders import load_tokenizer_encoder
from segmentlab.llm.jaccard import jaccard_components
from segmentlab.llm.language import LanguageModel
from segmentlab.llm.licenses import LicenseClassifier
from segmentlab.llm.mixing import MixPlan, plan_mix, assign_schedules_round_robin
from segmentlab.llm.substrings import remove_duplicate_spans
from segmentlab.llm.token_files import read_token_files, write_token_files
from segmentlab.sources.storage import resolve_output_folder

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

# Source weight schedules: decaying, ramping up from zero and peaking midway. Means are 3, 1 and 2.
SCHEDULES = [[4.0, 3.0, 2.0], [0.0, 1.0, 2.0], [1.5, 2.5, 1.5]]
MIX_BUDGET = 1.5
MAX_EPOCHS = 2


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def plan_curriculum(docs: DataFrame) -> MixPlan:
    """Plan the standard data mix, assigning SCHEDULES to sources round-robin."""
    return plan_mix(
        docs, assign_schedules_round_robin(docs, SCHEDULES), MIX_BUDGET, MAX_EPOCHS
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licence families and the paragraphs that declare them."""
    docs = read_corpus(spark, data_dir)
    scanned = LicenseClassifier.fit(docs).scan(docs)
    return scanned.select("doc_id", "license", "licenses", "findings")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both results."""
    path = vocabulary_path(BYTE_VOCABULARY, tokenizer_dir)
    return bpe.round_trip(read_corpus(spark, data_dir), path).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def export_tokens(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, and read back each document's offset and checksum."""
    folder = resolve_output_folder(spark, out_dir)
    path = vocabulary_path(WORD_VOCABULARY, tokenizer_dir)
    encoder = load_tokenizer_encoder(path, END_OF_DOCUMENT, by_word=True)
    write_token_files(read_corpus(spark, data_dir), folder, encoder)
    tokens_df = read_token_files(folder, raw=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def dedup_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return remove_duplicate_spans(read_corpus(spark, data_dir)).selectExpr(
        "doc_id",
        "text",
        "aggregate(removed_spans, 0L, (total, it) -> total + it.stop - it.start) AS removed_bytes",
        "removed_paragraphs",
        "removed_spans",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    components = jaccard_components(
        read_corpus(spark, data_dir), threshold=0.9, width=3
    )
    return components.select("doc_id", "n_shingles", "component_id", "kept")


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and training positions in the standard mix."""
    summary = plan_curriculum(read_corpus(spark, data_dir)).summary()
    return summary.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors at cosine similarity >= 0.9, flagging the first of each cluster as kept."""
    components = cosine_components(
        read_corpus(spark, data_dir, "embeddings"), threshold=0.9
    )
    return components.select("vec_id", "n_links", "component_id", "kept")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's languages, excluding the 25% flagged ``held_out`` from training."""
    held_out = F.expr("crc32(binary(string(doc_id))) % 4 <=> 2")
    docs = read_corpus(spark, data_dir).withColumn("held_out", held_out)
    predictions = LanguageModel.fit(docs.filter("NOT held_out")).identify(docs)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "languages")
