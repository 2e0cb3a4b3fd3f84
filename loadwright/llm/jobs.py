"""Jobs over a folder of corpus tables, each a function ``(spark, folder) -> DataFrame``.

``folder`` holds ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, quality), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding) and ``benchmark`` (item_id, text) as ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.llm import archive, language, licenses, line_rules, minhash, mixing, packing, quality, ranked_search, repeated_spans, urls, vectors, whitening
from loadwright.llm.storage import Workspace, table, text_remainder

SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    urls.Rule("block", "net"),
    urls.Rule("allow", "example.net", "/en/"),
    urls.Rule("block", "example.com", "/de/"),
    urls.Rule("allow", "org", "/fr/"),
)


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it passes the quality rules."""
    judged = line_rules.judge_documents(table(spark, folder, "documents"), ["doc_id"])
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "words_left", "base_failed", "kept")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    mixed = mixing.mix_documents(table(spark, folder, "documents"), SOURCE_WEIGHTS, ["doc_id"])
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document stands in the packed training sequences."""
    packed = packing.pack_documents(table(spark, folder, "documents"), ["doc_id"])
    return packed.select("row.doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Every paragraph that states a licence, with the licence family."""
    return licenses.find_licenses(table(spark, folder, "documents"), ["doc_id"]).select("row.doc_id", "paragraph", "family", "probability", "template_share", "statement")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document, by shingles of four words."""
    return minhash.near_duplicates(table(spark, folder, "documents"), shingle_words=4)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page is allowed or blocked, by rules and by the addresses it is linked with."""
    return urls.judge_pages(table(spark, folder, "pages"), URL_RULES, ["page_id"]).select("row.page_id", "host", "path", "rule", "verdict")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document; a third of the documents is never learned from."""
    docs = table(spark, folder, "documents")
    held_out = text_remainder(F.col("doc_id"), 3) == 1
    model = quality.train_on(docs, table(spark, folder, "labels"), ~held_out)
    scored = quality.score_documents(docs, model, ["doc_id"]).select("row.doc_id", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    found = vectors.search(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives and read the records back."""
    archives = Workspace(spark, "pages").folder
    archive.write_archives(table(spark, folder, "pages"), archives)
    return archive.read_archives(spark, archives, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of the documents is never learned from."""
    docs = table(spark, folder, "documents")
    held_out = text_remainder(F.col("doc_id"), 4) == 2
    found = language.identify(docs, language.train_on(docs, ~held_out), ["doc_id"]).select("row.doc_id", "lang_pred", "score")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur anywhere else."""
    left = repeated_spans.remove_repeats(table(spark, folder, "documents"), ["doc_id"])
    return left.select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that best match the words of each benchmark item."""
    found = ranked_search.rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of every vector."""
    white = whitening.whiten(table(spark, folder, "embeddings"), ["vec_id"])
    return white.select("row.vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")
