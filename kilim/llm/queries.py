"""The corpus operators applied to whole tables, with their results in a form that is easy to compare."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilim.llm import (
    byte_bpe,
    conversations,
    decontaminate,
    html_text,
    importance,
    lexical_search,
    line_windows,
    next_rows,
    piecewise_hash,
    repeated_spans,
    simhash,
    token_files,
    url_rules,
)
from kilim.session import work_path

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document lies inside passages of the benchmark, and of which items."""
    found = decontaminate.find_passages(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        _sha256(F.array_join("items", ",")).alias("items_sha256"), decontaminate.contaminated().alias("contaminated"),
    )


def rendered_conversations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chat text of every logged conversation that no other one continues."""
    return conversations.render_chats(_table(spark, base_dir, "conversations"))


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, base_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without passages of three lines, or whole shorter texts, that occur earlier."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    return line_windows.remove_repeated_passages(docs, removed="n_removed")


def piecewise_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint against that of an edited copy and of the next document.

    The copy's last quarter is replaced by the beginning of the next document.
    """
    docs = _table(spark, base_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = next_rows.with_next(piecewise_hash.with_fingerprint(docs), "doc_id", ["text", "fingerprint"], next_rows.cut_points(docs, "doc_id"))
    n = F.char_length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - quarter), F.substring("next_text", F.lit(1), quarter))
    both = pairs.select("doc_id", n.cast("long").alias("n_chars"), "fingerprint", "next_fingerprint", edited.alias("edited"))
    both = piecewise_hash.with_fingerprint(both, "edited", "edited_fingerprint")
    return both.select(
        "doc_id", "n_chars", _sha256(F.col("edited")).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        piecewise_hash.likeness_of("fingerprint", "edited_fingerprint").alias("near_edited"),
        piecewise_hash.likeness_of("fingerprint", "next_fingerprint").alias("near_next"),
    )


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    coded = byte_bpe.decode(byte_bpe.encode(_table(spark, base_dir, "documents")))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), _sha256(ids).alias("ids_sha256"), F.sha2("content", 256).alias("decoded_sha256"))


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    rules = rules.withColumn("path", F.when(F.col("path") != "/", F.col("path")))
    return url_rules.judge_urls(_table(spark, base_dir, "pages"), rules)


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int = importance.FITTED) -> DataFrame:
    """(id, text, class) of labelled documents, at most ``most``, chosen by a hash of their ids.

    Class 0 is for well written and harmless texts, the others for the rest by label. The bound
    lets the labels be sent to the texts, which need no shuffle.
    """
    kind = F.when(F.col("quality") == 1, F.col("toxic")).otherwise(F.col("toxic") + 2)
    known = labels.where("doc_id is not null and quality in (0, 1) and toxic in (0, 1)").select("doc_id", kind.alias("class"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumnRenamed("doc_id", "id")


def selected_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents drawn for training by their likeness to well written, harmless text."""
    docs = _table(spark, base_dir, "documents")
    return importance.select_documents(docs, labelled_texts(docs, _table(spark, base_dir, "labels")))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visible text of every page."""
    return html_text.with_visible_text(_table(spark, base_dir, "pages"))


def documents_without_repeated_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """What stays of every document without the 400-byte passages that occur more than once."""
    found = repeated_spans.remove_repeated_spans(_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("content", 256).alias("kept_sha256"), F.col("content").cast("string").alias("text"))


def stored_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from compact files."""
    folder = work_path(spark, "token-files", unique=True)
    token_files.write_token_files(_table(spark, base_dir, "documents"), folder)
    stored = token_files.read_token_files(spark, folder)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def best_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best, by shared rare words."""
    return lexical_search.rank_documents(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
