"""The corpus operators applied to the tables of a folder (``<folder>/<table>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm.byte_pairs import byte_pair_ids
from logwarden.llm.jaccard_join import near_duplicate_classes
from logwarden.llm.licenses import license_notices
from logwarden.llm.packing import packed_sequences
from logwarden.llm.pruned_graph import nearest_neighbours
from logwarden.llm.repetition import repetition_rules
from logwarden.llm.secret_scan import train_forest, without_secrets
from logwarden.llm.sentence_spans import without_repeated_spans
from logwarden.llm.suffix_buckets import without_repeated_strings
from logwarden.llm.toxicity import Models, fit, toxicity_scores
from logwarden.llm.vector_graph import near_duplicate_vectors
from logwarden.llm.whitening import fit_whitening, whiten
from logwarden.sources.storage import bounded_broadcast, materialize


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def sentence_span_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier document holds."""
    return without_repeated_spans(_documents(spark, folder))


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of repetition for every document, and whether it is kept."""
    return repetition_rules(_documents(spark, folder))


def repeated_string_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without 100-byte strings seen earlier."""
    return without_repeated_strings(_documents(spark, folder)).drop("kept")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return packed_sequences(_documents(spark, folder))


def byte_pair_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes decoded from them."""
    return byte_pair_ids(_documents(spark, folder), digest=True)


def shingle_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share 85% of their 4-word shingles."""
    return near_duplicate_classes(_documents(spark, folder), width=4, percent=85)


# One labelled document in five is kept from training.
HELD_OUT = "pmod(crc32(cast(cast(doc_id as string) as binary)), 5) = 0"


def toxicity_models(spark: SparkSession, folder: str) -> Models:
    """Models learnt from the labelled documents outside the held-out fifth."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").where(f"not ({HELD_OUT})")
    return fit(_documents(spark, folder).select("doc_id", "text").join(bounded_broadcast(labels, "labels"), "doc_id"))


def toxicity_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, and whether its label was held out."""
    return toxicity_scores(_documents(spark, folder), toxicity_models(spark, folder)).select(
        "doc_id", F.coalesce(F.expr(HELD_OUT), F.lit(False)).alias("held_out"), "score", "predicted")


def masked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its credentials masked."""
    return without_secrets(_documents(spark, folder), train_forest(spark))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    return license_notices(_documents(spark, folder))


def vector_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Links and classes of the vectors that nearly coincide with others of their label."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(rows.where("vec_id % 100 = 0"), rows)


# Entries are rounded down to 1/1024 and moved up, which keeps sums over them exact. Larger ones than a vector holds are clamped.
WHOLE_NUMBERS = "transform(embedding, c -> cast(floor(greatest(least(1024 * cast(c as double), 1e12), -1e12)) + 100000 as long))"


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The vectors on their eight leading principal axes with unit variance; one row for each vector and axis.

    Takes all vectors of the commonest length whose entries are finite. ``deviation`` is the
    squared distance from the mean, times the squared number of vectors; it is null where
    that exceeds a long. ``identity_error`` tells how far the result's covariance is from the identity.
    """
    finite = "size(embedding) > 0 and forall(embedding, c -> c is not null and not isnan(c) and abs(c) < double('infinity'))"
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").where(finite)
    length = rows.groupBy(F.size("embedding").alias("size")).count().agg(F.max_by("size", F.struct("count", "size"))).first()[0]
    rows = materialize(rows.where(F.size("embedding") == (length or 0)).select("vec_id", F.expr(WHOLE_NUMBERS).alias("x")),
                       "whole-vectors")
    return whitened_rows(rows)


def whitened_rows(rows: DataFrame) -> DataFrame:
    """One row for each vector of whole numbers ``x`` and principal axis; none for vectors without variance."""
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    model = fit_whitening(rows, "x")
    if model is None or not len(model.variances):
        return rows.sparkSession.createDataFrame([], schema)
    sums = ", ".join(str(int(s)) + "L" for s in model.sums)
    deviation = (f"aggregate(zip_with(x, array({sums}), (c, s) -> try_subtract(try_multiply({model.n}L, c), s)), 0L, "
                 "(total, d) -> try_add(total, try_multiply(d, d)))")
    explained = F.array(*(F.lit(float(v / model.total)) for v in model.variances))
    return whiten(rows.withColumn("deviation", F.expr(deviation)), "x", model).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("at")].alias("explained"), F.lit(model.identity_error).alias("identity_error"))
