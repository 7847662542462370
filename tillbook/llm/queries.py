"""Queries that run each operator on a full corpus folder: ``documents``, ``benchmark``, ``labels`` and ``pages``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.boilerplate import drop_boilerplate, extract_visible_text
from tillbook.llm.columns import text_or_empty, encode_utf8, split_words
from tillbook.llm.decontamination import with_contamination
from tillbook.llm.jaccard import with_near_duplicates
from tillbook.llm.mixing import cycled_weights, with_copies
from tillbook.llm.quality import with_quality
from tillbook.llm.sharding import with_shards
from tillbook.llm.substrings import remove_repeated_spans
from tillbook.llm.token_counts import DEFAULT_MODEL, count_tokens
from tillbook.llm.toxicity import fit_toxicity, with_toxicity
from tillbook.llm.warc import read_pages, write_archive
from tillbook.runtime import create_scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
# Set low because a site that rotates dozens of menus, ads and footers shows each on only 1-2% of its pages.
BOILERPLATE_MAX_SHARE = 0.005


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition counts, language distances and quality filter result."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return with_quality(docs).drop("text", "lang")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, with a digest of the matched items."""
    overlap = with_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a mix 1.5 times the corpus size, capped at two epochs."""
    mixed = with_copies(
        read_table(spark, data_dir, "documents"), cycled_weights(*SOURCE_WEIGHTS)
    )
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Return each document's toxicity score and evidence. A third of the labels are held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(encode_utf8("doc_id")) % 3 == 1
    scored = with_toxicity(
        docs,
        fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out)),
    )
    predicted = (F.col("score") >= threshold).cast("int")
    evidence = F.to_json("evidence").alias("evidence")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        evidence,
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive (temporary by default), read it back and summarize each record."""
    archive = archive or create_scratch_folder(spark)
    write_archive(read_table(spark, data_dir, "pages"), archive)
    pages = read_pages(
        spark,
        archive,
        payload_bytes=F.length("payload").cast("bigint"),
        payload_digest=F.sha2("payload", 256),
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-word spans that also occur in an earlier document."""
    kept_digest = F.sha2(F.array_join(split_words(text_or_empty()), " "), 256).alias(
        "kept_sha256"
    )
    return remove_repeated_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", kept_digest
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    model_path: str = DEFAULT_MODEL,
    limit: int = 4096,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed a context length of ``limit`` tokens."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), model_path)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at 85% Jaccard similarity of their four-word shingles."""
    grouped = with_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )
    return grouped.select("doc_id", "n_shingles", "component_id")


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's visible text and drop the boilerplate lines repeated across its site."""
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", extract_visible_text().alias("text")
    )
    return drop_boilerplate(pages, BOILERPLATE_MAX_SHARE).select(
        "page_id", "host", "n_lines", "n_dropped", "text"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into eight shards. They are balanced by row count, so adding one reshuffles all rows."""
    return with_shards(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        (F.length(encode_utf8()).cast("bigint") + 1).alias("size"),
        F.crc32(encode_utf8()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
