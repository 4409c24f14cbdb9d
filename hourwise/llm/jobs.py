"""The text-corpus jobs: each applies one operator to a stored table, whole."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.llm import chat, decontamination, exact, lines, mixing, passages, quality, repair, resampling, simhash, substrings, tokens, toxicity
from hourwise.llm.storage import new_folder, stored
from hourwise.sources.tables import read_table

# The vocabulary's file in the folder that TOKENIZER_DIR names, and the id that ends a document.
TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
# Documents from this score on count as toxic.
TOXIC = 0.3


def mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its size, its source's size and target, and the words that the mix takes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mixing.with_copies(docs).select(
        "doc_id", "_mix.size", "_mix.source_size", "_mix.target",
        (F.col("_mix.size") * F.col("_mix.copies")).alias("taken"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the figures that the quality rules read, and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    f = "figures."
    return quality.cascade(docs).select(
        "doc_id", f + "n_words", f + "word_chars", f + "n_symbols", f + "n_dup_lines", f + "n_repeat_words",
        "base_failed", "kept")


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """Per conversation, sizes and digests of its formatted text, read back from that text."""
    chats = chat.format_chats(chat.canonical_turns(conversations, "conv_id"))
    read = chats.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
                        chat.loss_text(F.col("segments")).alias("loss"))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its SimHash fingerprint and the smallest document it is linked with."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents, write their ids, and report per document what the files hold."""
    return token_report(spark, read_table(spark, tables_dir, "documents"))


def token_report(spark: SparkSession, docs: DataFrame) -> DataFrame:
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    manifest = tokens.write_tokens(docs, new_folder(spark, "token-ids"), tokenizer, END_ID)
    return tokens.read_tokens(manifest, tokens.crc32).withColumnRenamed("digest", "ids_crc32")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the words that lie in benchmark passages and the items they come from."""
    found = decontamination.benchmark_hits(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    hit = decontamination.covered_words(F.col("spans"))
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its toxicity score; a quarter of the labels is held out."""
    return scored_documents(spark, read_table(spark, tables_dir, "documents"), tables_dir)


def scored_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    return toxicity.score_toxicity(docs, labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "evidence")


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words lie in repeated passages, and a digest of the others."""
    found = passages.without_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many bytes lie in repeated strings, in how many runs, and a digest of the others."""
    found = substrings.without_repeats(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["first"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def without_template_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the template lines that recur across them."""
    return lines.without_templates(read_table(spark, tables_dir, "documents"))


def repaired_chats(conversations: DataFrame) -> DataFrame:
    """Per conversation, its faults, the cheapest edits that repair it, and a digest of the repaired text."""
    plans = stored(repair.plan_repairs(conversations), "chat-repairs")
    digests = repair.conversation_digests(repair.repaired_turns(conversations, plans))
    # A conversation without any turn left has no digest of its own.
    return plans.join(digests, F.equal_null(plans["conv_id"], digests["conv_id"]), "left").select(
        plans["*"], F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def target_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how much it looks like the benchmark, and its rank among the documents drawn for that."""
    docs, target = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    return resampling.resample(docs, target).select("doc_id", "n_features", "weight", "score", "rank")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the document that stays of those with the same text, and how many there are."""
    found = exact.exact_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.col("keeper").alias("keep_id"), F.col("count").alias("group_size"),
                        F.equal_null("doc_id", "keeper").alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
