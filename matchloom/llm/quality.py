"""A quality classifier that is co-trained on two views of a page: its content and its metadata.

Based on Blum and Mitchell, "Combining Labeled and Unlabeled Data with Co-Training" (1998).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.functions.constants import nested_literal
from matchloom.functions.text import trimmed
from matchloom.llm.batches import (
    Ragged,
    sizes_to_offsets,
    map_texts,
    run_start_mask,
    sanitize_text,
)
from matchloom.llm.learning import LinearModel, fit_logistic, labelled_sample
from matchloom.llm.tables import read_corpus_table
from matchloom.llm.words import between_spaces, shingles, split_words, translate
from matchloom.operators.reshape import union_all
from matchloom.operators.skew import repartition_for_parallelism
from matchloom.sources.workspace import materialize, temporary_tables

MAX_LABELLED = 20_000
METADATA_COLUMNS = ("source", "lang")
VIEWS = ("content", "metadata")

# Common prose punctuation. Any other non-alphanumeric, non-whitespace character is a symbol.
PUNCTUATION = ".,;:?'\"()-–—‘’“”„«»¿"

_SPACE, _LOWER, _UPPER, _DIGIT, _PUNCTUATION, _SYMBOL = range(6)
_WORD_BUCKETS = 32
_METADATA_BUCKETS = 256
# Smoothing added to ratio denominators, so that very short texts do not yield extreme features.
_DAMPING_CHARS, _DAMPING_WORDS = 100, 15
# Scale up the ratio features relative to the hashed words, so that they are regularized less.
_FEATURE_SCALE = 10
_L2_PENALTY = 1.0
# Every nth labelled row is held out from training and used to calibrate the views.
_CALIBRATION_STRIDE = 4


class QualityModel(NamedTuple):
    """A calibrated linear model for each view, and the model that combines their logits."""

    views: dict[str, LinearModel]
    combination: LinearModel
    metadata_columns: tuple[str, ...]
    # Number of documents that each view pseudo-labelled for the other.
    n_pseudo_labels: dict[str, int]


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    metadata_columns: Sequence[str] = METADATA_COLUMNS,
    max_labelled: int = MAX_LABELLED,
    n_exchanges: int = 3,
    pseudo_labels_per_round: int = 200,
    min_confidence: float = 0.9,
) -> QualityModel:
    """Co-train on ``documents`` and at most ``max_labelled`` of the ``labels`` (doc_id, quality).

    The content view uses character class ratios, repetition and hashed words. The metadata view
    uses ``metadata_columns`` and the page's size and layout. In each of ``n_exchanges`` rounds,
    each view scores the unlabelled documents and adds its ``pseudo_labels_per_round`` most
    confident predictions to the other view's training set. These follow the class balance of the
    true labels and must reach ``min_confidence``. Ties are broken by doc_id. A held-out set of
    labelled rows is used to calibrate and combine the views.

    Null labels, blank texts and null ids are ignored, and duplicate ids count once. With fewer
    than four labels, or only one class, every text scores 0.5.
    """
    valid_df = documents.where(
        F.col("doc_id").isNotNull() & trimmed("text").isNotNull()
    )
    featurized_df = repartition_for_parallelism(valid_df, "doc_id", waves=1).select(
        "doc_id",
        *(
            column.alias(view)
            for view, column in _feature_columns(metadata_columns).items()
        ),
    )
    with temporary_tables(documents.sparkSession):
        features = materialize(featurized_df, "quality-features")
        sample = labelled_sample(features, labels, "quality", max_labelled)
        labelled = (
            sample.withColumn("place", F.xxhash64("doc_id")).toArrow().sort_by("place")
        )
        labelled = labelled.select(["doc_id", *VIEWS, "label"]).sort_by("label")
        if len(labelled["label"].unique()) < 2 or len(labelled) < _CALIBRATION_STRIDE:
            return _untrained_model(metadata_columns)
        is_holdout = (
            np.arange(len(labelled)) % _CALIBRATION_STRIDE == _CALIBRATION_STRIDE - 1
        )
        holdout = labelled.filter(is_holdout)
        train = labelled.filter(~is_holdout)
        labelled_ids = labels.where(F.col("quality").isin(0, 1)).select("doc_id")
        unlabelled_df = materialize(
            features.join(labelled_ids, "doc_id", "left_anti"), "unlabelled"
        )

        positive_rate = train["label"].to_numpy().mean()
        quotas = {
            1: max(1, round(pseudo_labels_per_round * positive_rate)),
            0: max(1, round(pseudo_labels_per_round * (1 - positive_rate))),
        }
        pseudo_labels = {view: train.slice(0, 0) for view in VIEWS}
        views = {view: _fit_view(view, train, holdout) for view in VIEWS}
        for _ in range(n_exchanges):
            for view in VIEWS:
                candidates_df = unlabelled_df.where(
                    ~F.col("doc_id").isin(pseudo_labels[view]["doc_id"].to_pylist())
                )
                selected = _select_most_confident(
                    candidates_df,
                    _logit(view, F.col(view), views[view]),
                    quotas,
                    min_confidence,
                )
                pseudo_labels[view] = pa.concat_tables(
                    [pseudo_labels[view], selected.cast(train.schema)]
                )
            views = {
                view: _fit_view(
                    view, pa.concat_tables([train, pseudo_labels[other]]), holdout
                )
                for view, other in zip(VIEWS, reversed(VIEWS))
            }
    logits = np.column_stack(
        [views[view].logits(_feature_matrix(view, holdout)) for view in VIEWS]
    )
    equal_weight_prior = LinearModel(0.0, np.full(len(VIEWS), 1 / len(VIEWS)))
    combination = fit_logistic(
        logits, holdout["label"].to_numpy(), _L2_PENALTY, equal_weight_prior
    )
    counts = {view: len(pseudo_labels[view]) for view in VIEWS}
    return QualityModel(views, combination, tuple(metadata_columns), counts)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add quality_score (the probability that a page is good), per-view scores and a keep flag.

    keep is true when quality_score is at least 0.5. Existing columns with the same names are
    replaced. Null or blank text scores 0, null metadata is treated as its own category, and long
    texts are not truncated. Rows are scored independently, so duplicates get equal scores.
    """
    features = _feature_columns(model.metadata_columns)
    logits = {
        f"{view}_score": _logit(view, features[view], model.views[view])
        for view in VIEWS
    }
    bias, weights = model.combination
    combined = sum(
        (F.col(name) * weight for name, weight in zip(logits, weights.tolist())), bias
    )
    score = F.when(trimmed("text").isNull(), 0.0).otherwise(
        _logit_to_probability(combined)
    )
    return (
        repartition_for_parallelism(documents, waves=1)
        .withColumns(logits)
        .withColumns(
            {
                "quality_score": score,
                **{name: _logit_to_probability(F.col(name)) for name in logits},
            }
        )
        .withColumn("keep", F.col("quality_score") >= 0.5)
    )


def drop_low_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Filter to the rows that ``score_quality`` flags as keep, preserving the input columns."""
    packed_df = documents.select(
        "text", *model.metadata_columns, F.struct("*").alias("_row")
    )
    return score_quality(packed_df, model).where("keep").select("_row.*")


def _untrained_model(metadata_columns: Sequence[str]) -> QualityModel:
    views = {view: LinearModel(0.0, np.zeros(_METADATA_BUCKETS)) for view in VIEWS}
    combination = LinearModel(0.0, np.zeros(len(VIEWS)))
    return QualityModel(
        views, combination, tuple(metadata_columns), dict.fromkeys(VIEWS, 0)
    )


def _feature_columns(metadata_columns: Sequence[str]) -> dict[str, Column]:
    return {
        "content": map_texts("text", _content_features, "array<float>"),
        "metadata": _metadata_buckets(metadata_columns),
    }


def _classify_character(char: str) -> int:
    if char.isalpha():
        return _UPPER if char.isupper() else _LOWER
    if char.isdigit():
        return _DIGIT
    return (
        _SPACE if char.isspace() else _PUNCTUATION if char in PUNCTUATION else _SYMBOL
    )


def _content_features(texts: pa.Array) -> pa.Array:
    words = split_words(texts, between_spaces)
    char_classes = translate(words.chars.values, _classify_character, np.uint8)
    char_counts = [
        Ragged(char_classes == char_class, words.chars.bounds).sums()
        for char_class in (_UPPER, _DIGIT, _PUNCTUATION, _SYMBOL)
    ]
    hashes = words.hashes()
    trigrams = shingles(hashes, 3)
    is_repeat = ~(run_start_mask(hashes.values) | run_start_mask(hashes.owners))
    word_masks = (
        is_repeat,
        char_classes[words.starts] == _SYMBOL,
        char_classes[words.ends - 1] == _SYMBOL,
    )
    word_counts = [Ragged(mask, hashes.bounds).sums() for mask in word_masks]
    word_counts.append(trigrams.sizes - trigrams.distinct().sizes)
    n_chars = words.chars.sizes + _DAMPING_CHARS
    n_words = hashes.sizes + _DAMPING_WORDS
    ratios = np.vstack([char_counts / n_chars, word_counts / n_words]).T
    buckets = (
        hashes.owners * _WORD_BUCKETS + hashes.values.view(np.int64) % _WORD_BUCKETS
    )
    bag_of_words = np.bincount(buckets, minlength=len(texts) * _WORD_BUCKETS).reshape(
        len(texts), -1
    )
    ratio_features = _FEATURE_SCALE * np.hstack([ratios, np.sqrt(ratios)])
    features = np.hstack([ratio_features, bag_of_words / n_words[:, None]]).astype(
        np.float32
    )
    return Ragged(
        features.ravel(), sizes_to_offsets([features.shape[1]] * len(features))
    ).to_arrow()


def _metadata_buckets(metadata_columns: Sequence[str]) -> Column:
    """Hash the metadata columns and the log-binned size and layout features into buckets."""
    text = sanitize_text("text")
    size = F.octet_length(text) + 1

    def bytes_per(separator: str) -> Column:
        return size / (size - F.octet_length(F.replace(text, F.lit(separator))))

    features = [
        *map(F.col, metadata_columns),
        F.floor(F.log2(size)),
        F.floor(2 * F.log2(bytes_per("\n"))),
        F.floor(8 * F.log2(bytes_per(" "))),
    ]
    hashes = (F.hash(F.lit(index), feature) for index, feature in enumerate(features))
    return F.array(*(F.pmod(value, _METADATA_BUCKETS) for value in hashes))


def _feature_matrix(view: str, table: pa.Table) -> np.ndarray:
    values = table[view].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    if view == "content":
        return values
    counts = np.zeros((len(table), _METADATA_BUCKETS), np.float32)
    np.add.at(counts, (np.arange(len(table))[:, None], values), 1)
    return counts


def _logit(view: str, features: Column, model: LinearModel) -> Column:
    weights = nested_literal(model.weights.tolist(), "array<double>")
    if view == "content":
        terms = F.transform(features, lambda value, index: value * weights[index])
    else:
        terms = F.transform(features, lambda bucket: weights[bucket])
    return F.aggregate(terms, F.lit(model.bias), lambda acc, term: acc + term)


def _logit_to_probability(logit: Column) -> Column:
    return (1 + F.tanh(logit / 2)) / 2


def _fit_view(view: str, train: pa.Table, holdout: pa.Table) -> LinearModel:
    """Fit a view's model on ``train`` and calibrate its logits on ``holdout`` (Platt scaling)."""
    uncalibrated = fit_logistic(
        _feature_matrix(view, train), train["label"].to_numpy(), _L2_PENALTY
    )
    logits = uncalibrated.logits(_feature_matrix(view, holdout))[:, None]
    identity_prior = LinearModel(0.0, np.ones(1))
    intercept, (slope,) = fit_logistic(
        logits, holdout["label"].to_numpy(), _L2_PENALTY, identity_prior
    )
    return LinearModel(
        float(intercept + slope * uncalibrated.bias), slope * uncalibrated.weights
    )


def _select_most_confident(
    candidates_df: DataFrame,
    logit: Column,
    quotas: dict[int, int],
    min_confidence: float,
) -> pa.Table:
    """Return the most confidently predicted rows for each label, up to that label's quota."""
    top_per_label = (
        candidates_df.withColumns(
            {"label": F.lit(label), "margin": logit if label else -logit}
        )
        .where(_logit_to_probability(F.col("margin")) >= min_confidence)
        .orderBy(F.desc("margin"), "doc_id")
        .limit(quota)
        for label, quota in quotas.items()
    )
    selected = union_all(top_per_label).drop("margin").toArrow().sort_by("doc_id")
    return selected.filter(run_start_mask(selected["doc_id"].to_numpy()))


def run_score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model and return the scores and keep flag for every document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality_model(documents, read_corpus_table(spark, data_dir, "labels"))
    scored = score_quality(documents, model)
    return scored.select(
        "doc_id", "keep", "quality_score", "content_score", "metadata_score"
    )
