"""Check that heavily duplicated rows do not cause partition skew. The texts are synthetic."""

import pytest
from pyspark.sql import functions as F

from matchloom.llm import decontamination, quality, toxicity
from tests.llm.support import make_texts_df
from tests.support import make_df


def by_toxicity(spark, documents):
    return toxicity.score_toxicity(documents, toxicity.build_lexicon_model(["nitwit"]))


def by_quality(spark, documents):
    labels_df = make_df(spark, "doc_id bigint, quality int", [])
    return quality.score_quality(
        documents, quality.fit_quality_model(documents, labels_df, ())
    )


def by_leaks(spark, documents):
    benchmark_df = make_df(spark, "item_id bigint, text string", [(1, "an item")])
    return decontamination.find_benchmark_leaks(documents, benchmark_df)


@pytest.mark.parametrize("scored", [by_toxicity, by_quality, by_leaks])
def test_duplicate_rows_are_evenly_distributed_across_partitions(spark, scored):
    n_cores = spark.sparkContext.defaultParallelism
    duplicates_df = make_texts_df(spark, [(1, "the same text again")] * 100 * n_cores)
    partition_counts = (
        scored(spark, duplicates_df).groupBy(F.spark_partition_id()).count().collect()
    )
    assert len(partition_counts) == n_cores
    # Round-robin partitioning starts at a separate offset for each input partition, so each one
    # can add one extra row to an output partition.
    assert (
        max(row["count"] for row in partition_counts)
        <= 100 + duplicates_df.rdd.getNumPartitions()
    )
