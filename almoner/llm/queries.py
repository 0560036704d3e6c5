"""Queries that run each operator with production settings on a full table under ``data_dir``."""

from __future__ import annotations

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from almoner.llm import (
    exact_dedup,
    line_dedup,
    mixing,
    neighbours,
    simhash,
    substring_dedup,
)
from almoner.llm.bpe import BytePairCodec
from almoner.llm.chat import (
    format_chats,
    extract_loss_text,
    parse_turns,
    assemble_conversations,
)
from almoner.llm.main_text import with_main_text
from almoner.llm.toxicity.classifier import ToxicityModel, fit_toxicity

TOKENIZER_FILE = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5
MAX_EPOCHS = 2
TOXICITY_THRESHOLD = 0.3
NUM_FOLDS = 4
HELD_OUT_FOLD = 2
QUERY_SAMPLE_INTERVAL = 50
NUM_NEIGHBOURS = 5

EXACT_DUPLICATES_SQL = (files(__package__) / "sql/exact_duplicates.sql").read_text(
    "utf-8"
)
REPEATED_PASSAGES_SQL = (files(__package__) / "sql/repeated_passages.sql").read_text(
    "utf-8"
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns``, then parse the output to count and hash each chat's turns and loss text."""
    lines = transform(
        "turns", lambda t: concat(t["role"], lit("\n"), t["text"], lit("\n"))
    )
    return (
        assemble_conversations(format_chats(turns))
        .withColumn("turns", parse_turns(col("text")))
        .withColumn("learned", extract_loss_text(col("segments")))
        .select(
            "conv_id",
            size("turns").cast("long").alias("n_turns"),
            sha2(array_join(lines, ""), 256).alias("turns_sha256"),
            length("learned").cast("long").alias("loss_chars"),
            sha2("learned", 256).alias("loss_sha256"),
            length("text").cast("long").alias("formatted_chars"),
            "status",
            "rejected_turn",
        )
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, with boilerplate removed."""
    pages = with_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document after removing lines within one edit of an earlier line."""
    deduplicated = line_dedup.remove_repeated_lines(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated.select("doc_id", "n_lines", "n_removed", "text")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    codec = load_default_codec(spark)
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", codec.encode("text").alias("ids")).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    plan = plan_default_mix(read_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated passages and hash the remaining text."""
    deduplicated = substring_dedup.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    score = fit_default_toxicity_model(
        docs, read_table(spark, data_dir, "labels")
    ).score("text")
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours in the full table for every 50th embedding id."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return neighbours.find_nearest_neighbours(
        embeddings, queries, NUM_NEIGHBOURS
    ).neighbours


def load_default_codec(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairCodec:
    """Load the production tokenizer from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return BytePairCodec(spark, os.path.join(directory, TOKENIZER_FILE))


def plan_default_mix(docs: DataFrame) -> DataFrame:
    """Build the sampling plan for the production source mix."""
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.plan_mix(docs, weights, MIX_SCALE, MAX_EPOCHS)


def fit_default_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a toxicity model, holding out one fold of labels for evaluation."""
    return fit_toxicity(docs, labels.filter(~_is_held_out()))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(HELD_OUT_FOLD)
