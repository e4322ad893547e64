"""From raw documents to training tokens, in stages that each write a table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import bytepairs, language, mixing, overlap, quality
from encore.llm.common import table
from encore.session import Stages, materialize


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. It learns from the
    labels of ``folder``."""
    labelled = table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.train(docs, labelled)
    return quality.with_quality(docs, model, score="_quality").where("_quality >= 0.5").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language: those without letters and
    those nearly as close to a second language. It learns from the stated languages."""
    found = language.with_language(docs, language.train(docs))
    return found.where((F.col("lang_pred") != language.UNDETERMINED) & ~F.col("lang_ambiguous")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies. Rows that
    share an id or have none are told apart, so a row that was loaded twice stays once
    and different texts under one id both stay."""
    stages = Stages(spark)
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        extra = overlap.near_copies(docs, stages).where("doc_id <> component_id").select("doc_id")
        return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)
    # Written once, as the numbers of rows may differ when they are computed again.
    rows = stages.materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = overlap.near_copies(rows.select(F.col("_row").alias("doc_id"), "text"), stages)
    # Texts without words are in no group; of those, rows with one id are copies.
    alone = F.col("doc_id").isNotNull() & (F.col("n_shingles") == 0)
    kept = (rows.select("_row", "doc_id").join(groups.withColumnRenamed("doc_id", "_row"), "_row")
            .groupBy(F.when(~alone, F.col("component_id")).alias("group"), F.when(alone, F.col("doc_id")).alias("id"))
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first"))
            .select("first._row"))
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source by its weight and put the documents in training order; a
    document that is taken again comes again."""
    return mixing.training_order(mixing.mix_sources(docs, Stages(spark), mix="_mix"), "_mix").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document, and their number, in the order in which ``docs``
    were written: ``position`` grows in it. Tables are not read back in that order, but the
    names of their files and the places of the rows in them tell it. Texts are sorted before
    they are encoded, as sorting first samples its input and would have them encoded twice."""
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long")
    docs = docs.select("doc_id", "source", "lang", "text", (F.shiftleft(part, 40) + F.col("_metadata.row_index")).alias("position")).orderBy("position")
    coded = bytepairs.with_tokens(docs, bytepairs.read_rank_file())
    return coded.select("position", "doc_id", "source", "lang", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
                        "tokens")


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
STAGES: list[tuple[str, Stage]] = [
    ("quality", keep_good),
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_each_group),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``. Every stage's table is written to
    the shared folder and read again, so a lost executor costs no earlier stage."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
