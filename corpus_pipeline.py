"""Convert raw documents into packed training sequences in five materialized stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.llm.decontamination import drop_contaminated
from matchloom.llm.jaccard_join import drop_near_duplicates
from matchloom.llm.line_dedup import COPY_SIMILARITY, drop_boilerplate_lines
from matchloom.llm.packing import pack_documents, with_checksums
from matchloom.llm.quality import drop_low_quality, fit_quality_model
from matchloom.llm.tables import read_corpus_table
from matchloom.sources.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank documents and those rejected by the co-trained quality classifier."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    return drop_low_quality(docs, fit_quality_model(docs, labels))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and drop documents that contain only boilerplate.

    Heavily duplicated documents keep their lines, so one copy survives near-duplicate removal.
    """
    input_df = docs.select("text", "source", F.struct("*").alias("original"))
    cleaned_df = drop_boilerplate_lines(input_df, "source", copy_share=COPY_SIMILARITY)
    filtered_df = cleaned_df.where(
        (F.col("n_dropped_lines") == 0) | F.col("text").rlike(r"\S")
    )
    updated_row = (
        F.col("original")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("bigint"))
    )
    return filtered_df.select(updated_row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the segments with their token ids."""
    return with_checksums(pack_documents(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the documents in ``sf_dir``, materializing each output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
