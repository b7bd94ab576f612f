"""Queries that run each corpus operator on its full input table in a data directory, using production settings."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    length,
    lit,
    size,
    when,
)

from wickline.llm.decontamination import find_leaks
from wickline.llm.exact_dedup import mark_exact_duplicates
from wickline.llm.extraction import extract_main_text
from wickline.llm.jaccard import jaccard_join
from wickline.llm.lines import remove_repeated_lines
from wickline.llm.pieces import encode
from wickline.llm.quality import score_quality, train_quality_model
from wickline.llm.support.training import is_held_out
from wickline.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from wickline.llm.toxicity import TOXIC_FROM, learn_lexicon, score_toxicity
from wickline.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rule_table
from wickline.llm.warc import read_records, resolve_revisits, write_archive
from wickline.storage.scratch import create_scratch_folder

# Crawl allow/block rules by site and path. If none matches, hosts containing a spam keyword are blocked.
SITE_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}
SPAM_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)


def get_sql_statement(name: str) -> str | None:
    """Return the DuckDB SQL for the named query function, or None if it has none."""
    sql_file = resources.files("wickline.llm") / "sql" / f"{name}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels for the training split, excluding held-out documents."""
    return LABELS.read(spark, data_dir).filter(~is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for insults and threats, using a lexicon learned from the training split."""
    docs = DOCUMENTS.read(spark, data_dir)
    scores = score_toxicity(
        docs,
        learn_lexicon(docs.filter(~is_held_out()), training_labels(spark, data_dir)),
    )
    return scores.select(
        *_prediction_columns(TOXIC_FROM), size("attacks").alias("n_attacks")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document and item: passage count, total edits and matched span.

    Window matches overlap, so they count only when no other passage matches, as a single passage with the fewest edits.
    """
    leaks = find_leaks(DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir))
    disjoint_edits = when(~col("is_window"), col("edits"))
    return leaks.groupBy("doc_id", "item_id").agg(
        greatest(count(disjoint_edits), lit(1)).alias("n_passages"),
        coalesce(F.sum(disjoint_edits), F.min("edits")).alias("edits"),
        F.min("start").alias("span_start"),
        F.max("end").alias("span_end"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, using an additive model fitted to the training labels."""
    docs = DOCUMENTS.read(spark, data_dir)
    return score_quality(
        docs, train_quality_model(docs, training_labels(spark, data_dir))
    ).select(*_prediction_columns(0.5))


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with three-word shingle Jaccard similarity >= 0.9."""
    return jaccard_join(DOCUMENTS.read(spark, data_dir), shingle_words=3, threshold=0.9)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page as a WARC response or revisit record, then read the archive back and return record metadata."""
    archive_dir = create_scratch_folder(spark, "warc").path
    write_archive(PAGES.read(spark, data_dir), archive_dir)
    records = resolve_revisits(read_records(spark, archive_dir))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, removing the site template and other boilerplate."""
    texts = extract_main_text(PAGES.read(spark, data_dir))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", n_chars, "template_chars", "furniture_chars"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every document to the canonical document retained by exact-text deduplication."""
    return mark_exact_duplicates(DOCUMENTS.read(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are exact or near duplicates of an earlier line in the corpus."""
    return remove_repeated_lines(
        DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    )


def piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's SentencePiece token ids and whether they decode to the original text."""
    return encode(DOCUMENTS.read(spark, data_dir)).withColumn(
        "n_tokens", size("token_ids").cast("long")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's URL. `pattern` is the deciding rule; `rule` is set only if that is a site rule."""
    rules = [(pattern, action, 1) for pattern, action in SITE_RULES.items()]
    rules += [(f"*^{word}^*", BLOCK, 0) for word in SPAM_HOST_WORDS]
    verdicts = apply_url_rules(
        PAGES.read(spark, data_dir), create_rule_table(spark, rules)
    )
    site_rule = when(col("priority") == 1, col("pattern"))
    return verdicts.select(
        "page_id", "host", "path", site_rule.alias("rule"), "verdict", "pattern"
    )


def _prediction_columns(threshold: float) -> list[Column]:
    predicted = (col("score") >= threshold).cast("int")
    return [
        col("doc_id"),
        is_held_out().alias("held_out"),
        col("score"),
        predicted.alias("predicted"),
    ]
