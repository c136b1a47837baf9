"""Predefined corpus reports over the documents, labels, benchmark, pages and embeddings tables."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    crc32,
    length,
    sha2,
    size,
    struct,
    transform,
    zeroifnull,
)

from riskloom.llm import pieces, vector_search
from riskloom.llm.capture_index import index_captures
from riskloom.llm.decontamination import find_leaks, split_items
from riskloom.llm.line_dedup import drop_duplicate_lines
from riskloom.llm.near_dedup import cluster_near_duplicates
from riskloom.llm.quality import MIN_SCORE, fit_quality_model
from riskloom.llm.rows import text_or_empty
from riskloom.llm.secret_scan import KNOWN_PATTERNS, scan_secrets
from riskloom.llm.span_dedup import remove_duplicate_spans
from riskloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_rules,
    fit_url_model,
    classify_urls,
)
from riskloom.llm.warc import write_archives
from riskloom.sources.tables import read_table
from riskloom.storage.files import Location
from riskloom.storage.scratch import scratch_path

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
CRAWL_TIME = datetime(2025, 1, 1, tzinfo=UTC)
PIECE_MODEL = "piece_bpe_32k.model"


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL by rule, falling back to a model trained on the rule matches."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    model = fit_url_model(apply_rules(pages, URL_RULES))
    return classify_urls(pages, URL_RULES, model).drop("url")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and read back their record metadata and per-URL capture numbers."""
    archive_dir = scratch_path(spark, "warc")
    manifest = write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, CRAWL_TIME
    )
    Location(spark, archive_dir).remove_at_exit()
    record_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return index_captures(manifest).select(
        *record_columns, "url_key", "timestamp", "capture_no"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination flag, leaked item count and top match."""
    docs = read_table(spark, data_dir, "documents")
    leaks = find_leaks(docs, split_items(read_table(spark, data_dir, "benchmark")))
    top_match = F.max(struct("score", "question_overlap", "answer_overlap", "item_id"))
    leak_summary = leaks.groupBy("doc_id").agg(
        count("*").alias("n"), top_match.alias("clearest")
    )
    doc_ids = docs.select("doc_id").filter(col("doc_id").isNotNull()).distinct()
    return doc_ids.join(leak_summary, "doc_id", "left").select(
        "doc_id",
        col("n").isNotNull().alias("contaminated"),
        zeroifnull("n").alias("n_items"),
        "clearest.*",
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id % 50 = 0 AND q.vec_id <> v.vec_id
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours by inner product for each embedding whose id is divisible by 50.

    Self-matches are excluded.
    """
    vectors = vector_search.quantise(read_table(spark, data_dir, "embeddings"))
    queries = vectors.filter(col("vec_id") % 50 == 0)
    return vector_search.search_top_k(vector_search.build_index(vectors), queries, k=5)


def piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded text."""
    round_trip = pieces.make_round_trip_udf(
        spark, pieces.resolve_model_path(PIECE_MODEL)
    )(text_or_empty("text"))
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", round_trip.alias("coded"))
        .select("doc_id", "coded.*")
        .select(
            "doc_id",
            size("ids").cast("long").alias("n_tokens"),
            sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
                "ids_sha256"
            ),
            sha2("text", 256).alias("decoded_sha256"),
        )
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents and flag all but the first in each cluster as duplicates."""
    clusters = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn("is_duplicate", col("doc_id") != col("class_id"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of known-pattern matches."""
    known_kinds = [pattern.kind for pattern in KNOWN_PATTERNS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        sha2(format_spans(filter_spans(*known_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a quarter of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    score = model.scorer(spark)(text_or_empty("text"))
    scored = docs.select("doc_id", is_held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and report per-document removal counts and output digests."""
    return remove_duplicate_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


REPEATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS line_key
    FROM lines
), judged AS (
    SELECT *, length(line_key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY line_key) AS goes
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), ''))
        AS kept_sha256
FROM judged
GROUP BY doc_id
"""


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents and report per-document counts and output digests."""
    return drop_duplicate_lines(
        read_table(spark, data_dir, "documents")["doc_id", "text"]
    ).select(
        "document.doc_id",
        "n_lines",
        "n_dropped",
        sha2("document.text", 256).alias("kept_sha256"),
    )
