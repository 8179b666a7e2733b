"""The corpus operators applied to stored tables: functions of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (decontamination, hard_negatives, jaccard_join, packing, personal_data, quality_model,
                          quality_rules, secret_scan, sharding, token_files, toxicity, url_rules, whitening)
from shoplens.session import cut_lineage, run_folder

TOXIC_FROM = 0.3
JOIN_WORDS, JOIN_PERCENT = 4, 85
SHARDS = tuple(f"shard-{k:03d}" for k in range(64))
URL_RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block"))

LABELS = 10
COMPONENTS = 16


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _digest_of(spans: Column) -> Column:
    return F.sha2(spans, 256)


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the pattern's spans, and all spans."""
    found = personal_data.scan_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"))
    listed = lambda name: F.array_join(F.transform(name, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("pattern_spans", lambda s: s.kind == kind)).cast("long")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
                        _digest_of(listed("pattern_spans")).alias("base_sha256"),
                        listed("personal_data").alias("spans"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, by a lexicon learnt without the held-out quarter of labels."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    lexicon = toxicity.learn_lexicon(docs, _table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score_texts(docs, lexicon).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"), "toxic_hits")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document, and whether it passes the rules for its language and source."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    measured = cut_lineage(quality_rules.measure_texts(docs).drop("text"), "text_measures")
    return quality_rules.judge_texts(measured, quality_rules.fences(measured)).select(
        "doc_id", *quality_rules.MEASURES, "base_failed", "kept")


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and digest of the known forms, and all spans."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scanned = cut_lineage(secret_scan.scan_texts(docs).drop("text"), "secret_tokens")
    found = secret_scan.secret_spans(scanned, secret_scan.dismissal_levels(scanned))
    count = lambda k: F.size(F.filter("base", lambda s: s.kind == k)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{kind}") for k, kind in enumerate(secret_scan.KINDS[:3])],
                        _digest_of(secret_scan.span_list(F.col("base"))).alias("base_sha256"),
                        secret_scan.span_list(F.col("secrets")).alias("spans"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 2048 tokens."""
    return packing.pack_pieces(packing.cut_pieces(_table(spark, data_dir, "documents")))


def grade_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's expected grade, and whether it is worth keeping.

    Ratings combine the two labels: 0 poor, 1 well written but toxic, 2 good.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    model = quality_model.learn_grades(docs, _table(spark, data_dir, "labels"), grade)
    return quality_model.grade_texts(docs, model).drop("text")


def group_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of texts that share most of their runs of four words."""
    return jaccard_join.similar_groups(_table(spark, data_dir, "documents"), JOIN_WORDS, JOIN_PERCENT).drop("digest")


def find_benchmark_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold a benchmark question, with the question's id."""
    return decontamination.find_questions(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    rules = spark.createDataFrame(URL_RULES, url_rules.RULES_SCHEMA)
    return url_rules.judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, by its id and text."""
    docs = _table(spark, data_dir, "documents")
    return sharding.assign_shards(docs, [F.col("doc_id"), F.col("text")], SHARDS).drop("text")


def mine_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth vector; a seventh of the labels is shifted to make near rows of other labels."""
    rows = _table(spark, data_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % LABELS).otherwise(F.col("label"))
    whole = whitening.usable_vectors(rows.withColumn("label", label), "vec_id",
                                     whitening.whole_vectors(F.col("embedding"), 256, 0), "label")
    return hard_negatives.mine_negatives(whole, F.col("vec_id") % 50 == 0)


def write_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place and checksum in token files, written and read back."""
    path = run_folder(spark, "token_files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), path)
    return token_files.read_token_files(spark, path)


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable vector's coordinates on the 16 main axes, with the fit's figures."""
    rows = whitening.usable_vectors(_table(spark, data_dir, "embeddings"), "vec_id",
                                    whitening.whole_vectors(F.col("embedding"), 64, 1_000_000))
    return whitening.whitened_components(rows, COMPONENTS)
