import pytest

from matchloom.llm.bloom import build_bloom_predicate


@pytest.mark.parametrize("max_bytes, most_others", [(1 << 20, 500), (64, 20_000)])
def test_no_false_negatives_even_when_filter_is_saturated(
    spark, max_bytes, most_others
):
    filtered_df = spark.range(25_000).where(
        build_bloom_predicate(spark.range(5_000), "id", max_bytes)
    )
    assert filtered_df.where("id < 5000").count() == 5_000
    assert filtered_df.where("id >= 5000").count() <= most_others
