import random

from matchloom.llm import line_dedup
from matchloom.llm.url_templates import url_host
from matchloom.session import settings
from tests.llm.support import assert_matches_sql, with_conflicting_columns, write_corpus
from tests.support import assert_rows, make_df, measure_shuffle_bytes


def apply_line_dedup(spark, rows, **options):
    pages_df = make_df(spark, "url string, text string", rows)
    pages_df = with_conflicting_columns(
        pages_df, "site", "row", "lines", "dropped", "n_lines", "sizes"
    )
    result_df = line_dedup.drop_boilerplate_lines(pages_df, url_host("url"), **options)
    assert result_df.columns == [*pages_df.columns, "n_dropped_lines"]
    return result_df.select("text", "n_lines", "n_dropped_lines")


def test_boilerplate_is_detected_per_host(spark, any_size):
    rows = [
        ("http://a/1", "Menu\none\n\nhalf\nMenu"),
        ("http://A/2", " Menu\r\ntwo\n\nhalf"),
        ("http://a/3", "Menu"),
        ("http://a/4", None),
        ("http://b/1", "Menu\nagain\nagain\nagain"),
        ("http://b/2", ""),
    ]
    assert_rows(
        apply_line_dedup(spark, rows, max_ratio=0.5, min_pages=1),
        [
            ("one\n\nhalf", 5, 2),
            ("two\n\nhalf", 4, 1),
            ("", 1, 1),
            (None, 0, 0),
            ("Menu\nagain\nagain\nagain", 4, 0),
            ("", 1, 0),
        ],
    )


def test_handles_small_hosts_duplicate_rows_and_long_pages(spark, as_if_large):
    unique_lines = [f"line {i}" for i in range(100_000)]
    rows = [
        ("http://small/", "only page"),
        ("http://big/", "\nFooter\n".join(unique_lines)),
    ]
    rows += [("http://big/", "Footer")] * 30
    expected = [("only page", 1, 0), ("\n".join(unique_lines), 199_999, 99_999)] + [
        ("", 1, 1)
    ] * 30
    assert_rows(apply_line_dedup(spark, rows), expected)


def test_duplicate_pages_keep_body_and_drop_footer(spark, any_size):
    article = "\n".join(f"paragraph {i} of the article" for i in range(10))
    unique_texts = [f"page number {i}" for i in range(20)]
    near_duplicates = [f"{article}\nedit {i}" for i in range(10)]
    texts = [
        f"{text}\nFooter" for text in unique_texts + near_duplicates + [article] * 10
    ]
    rows = [("http://a/", text) for text in [*texts, "Footer", "", None]]
    expected = [(text, 2, 1) for text in unique_texts] + [
        (text, 12, 1) for text in near_duplicates
    ]
    expected += [(article, 11, 1)] * 10 + [("", 1, 1), ("", 1, 0), (None, 0, 0)]
    assert_rows(
        apply_line_dedup(spark, rows, copy_share=line_dedup.COPY_SIMILARITY), expected
    )


def test_duplicate_pages_count_once_toward_site_size(spark):
    article = " ".join(f"word{i}" for i in range(60))
    unique_texts = [f"page number {i}" for i in range(6)]
    duplicates = [article] * 60 + [f"{article} edit{i}" for i in range(60)]
    rows = [
        ("http://a/", text)
        for text in [*(f"{text}\nFooter" for text in unique_texts), *duplicates]
    ]
    expected = [(text, 2, 1) for text in unique_texts] + [
        (text, 1, 0) for text in duplicates
    ]
    assert_rows(
        apply_line_dedup(
            spark, rows, max_ratio=0.5, copy_share=line_dedup.COPY_SIMILARITY
        ),
        expected,
    )


def test_pages_with_null_site_are_grouped_together(spark):
    pages_df = make_df(
        spark, "source string, text string", [(None, "a\nb"), (None, "a"), ("", "a")]
    )
    result_df = line_dedup.drop_boilerplate_lines(pages_df, "source", min_pages=2)
    assert_rows(
        result_df.select("source", "text"), [(None, "b"), (None, ""), ("", "a")]
    )


def test_page_text_is_not_shuffled_when_boilerplate_is_small(spark, tmp_path):
    # Use random hex digits so that shuffle compression cannot shrink the articles much.
    rng = random.Random(5)
    articles = [rng.randbytes(1_000).hex() for _ in range(3_000)]
    rows = [
        (doc_id, f"Menu\n{text}", "en", f"site{doc_id % 3}")
        for doc_id, text in enumerate(articles)
    ]
    data_dir = write_corpus(tmp_path, documents=rows)

    def run_and_verify():
        result_df = line_dedup.run_drop_boilerplate_lines(spark, data_dir)
        assert_rows(result_df.select("doc_id", "text"), enumerate(articles))

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        assert (
            measure_shuffle_bytes(spark, run_and_verify) < sum(map(len, articles)) / 10
        )


def test_empty_input_returns_no_rows(spark):
    assert apply_line_dedup(spark, []).count() == 0


def test_sample_corpus_matches_reference_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    result_df = line_dedup.run_drop_boilerplate_lines(spark, data_dir)
    assert_matches_sql(result_df, line_dedup.TEXTS_WITHOUT_BOILERPLATE_SQL, data_dir)
