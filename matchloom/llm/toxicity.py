"""Lexicon-based toxicity scoring that tolerates misspellings and down-weights quotations.

The lexicon, a weight per term and edit distance, and a calibration curve from summed hits to a
probability are all learned from labelled documents. Scores depend only on the text.
"""

import math
import re
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.llm.batches import (
    Ragged,
    map_texts,
    run_start_mask,
    slice_texts,
    sanitize_text,
)
from matchloom.llm.learning import LinearModel, fit_logistic, labelled_sample, sigmoid
from matchloom.llm.lexicon_trie import STEM_MARK, WILDCARD, Lexicon, Matches
from matchloom.llm.tables import read_corpus_table
from matchloom.llm.words import (
    Words,
    to_code_points,
    letters_and_digits,
    shingles,
    from_code_points,
    split_words,
    translate,
    words_from_code_points,
)
from matchloom.operators.reshape import first_per_key
from matchloom.operators.skew import repartition_for_parallelism
from matchloom.sources.workspace import materialize, temporary_tables

MAX_LABELLED = 50_000
MAX_TERMS = 5_000
CONTEXT_WORDS = 8

# Digits and symbols used in place of letters. An asterisk is a wildcard for any letter.
LEET_SUBSTITUTIONS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}
LEET_SUBSTITUTIONS |= {"@": "a", "$": "s", "!": "i", "*": "*"}
# Second-person and reported-speech markers in English, German, French and Spanish.
SECOND_PERSON_WORDS = (
    """you your yourself du dich dir dein deine tu toi vous votre tú usted eres"""
)
REPORTED_SPEECH_WORDS = """said says wrote writes called quoted quote word term slur insult reported sagte
    schrieb nannte wort zitat dit écrit mot terme citation dijo escribió llamó palabra término"""
# Weight multipliers for hits that address nobody, are quoted, or occur in reported speech.
UNADDRESSED, QUOTED, REPORTED = 0.8, 0.25, 0.5

_SECOND_PERSON_PATTERN = re.compile(
    rf"\b(?:{'|'.join(SECOND_PERSON_WORDS.split())})\b", re.IGNORECASE
)
_REPORTED_SPEECH_PATTERN = re.compile(
    rf"\b(?:{'|'.join(REPORTED_SPEECH_WORDS.split())})\b", re.IGNORECASE
)
_QUOTE_MARK_PATTERN = re.compile(
    r"""(?P<opens>(?<![^\s(\[:])["'“‘„](?=\S)|«)|(?<=\S)["'”’“](?!\w)|»"""
)

_STEM_LENGTHS = range(4, 8)
_MAX_EDITS = 2
# A term's toxic rate must exceed the base rate by at least this fraction of (1 - base rate).
_MIN_WEIGHT = 0.4
# Prior on term weights: the exact-match weight, its decay per edit, and its pseudo-count.
_PRIOR_WEIGHT = 0.9
_PRIOR_PER_EDIT = 0.85
_PRIOR_SIGHTINGS = 2
_NEGLIGIBLE_WEIGHT = 0.1
# Without labels, a single unquoted hit classifies a text as toxic.
_PRIOR_CALIBRATION = LinearModel(-4.0, np.array([6.0, 0.0]))

_SCORE_RESULT_TYPE = """struct<score: double, features: array<double>, hits: array<struct<
    start: bigint, end: bigint, term: string, edits: bigint, weight: double, context: double>>>"""


class ToxicityModel(NamedTuple):
    """Terms, their weights by edit distance, and the calibration curve from features to logits."""

    terms: list[str]
    weights: np.ndarray
    curve: LinearModel


def build_lexicon_model(terms: Sequence[str]) -> ToxicityModel:
    """Build a model with prior weights from single lowercase words or stems ending in '…'."""
    unique_terms = sorted(set(terms))
    prior_weights = _PRIOR_WEIGHT * _PRIOR_PER_EDIT ** np.arange(_MAX_EDITS + 1)
    return ToxicityModel(
        unique_terms, np.tile(prior_weights, (len(unique_terms), 1)), _PRIOR_CALIBRATION
    )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    known_terms: Sequence[str] = (),
    max_labelled: int = MAX_LABELLED,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a model on at most ``max_labelled`` of the ``labels`` (doc_id, toxic), sampled by hash.

    The lexicon contains ``known_terms`` plus up to ``max_terms`` words and stems most strongly
    associated with toxic documents. Fuzzy matches are down-weighted if they occur in clean
    documents. Null labels are ignored. Unless both classes are present, the result is
    ``build_lexicon_model(known_terms)``.
    """
    texts = documents.select("doc_id", sanitize_text("text").alias("text"))
    with temporary_tables(documents.sparkSession):
        labelled = labelled_sample(texts, labels, "toxic", max_labelled)
        deduplicated_df = materialize(_deduplicate_sample(labelled), "labelled")
        base_rate = deduplicated_df.agg(F.avg("label")).first()[0]
        if base_rate in (None, 0, 1):
            return build_lexicon_model(known_terms)
        sample = repartition_for_parallelism(deduplicated_df, "doc_id", waves=1)
        candidates, min_llr = _select_candidate_terms(sample, base_rate, max_terms)
        model = _fit_term_weights(sample, candidates, known_terms, base_rate, min_llr)
        features_df = sample.select(
            "doc_id", _score_texts(model).features.alias("features"), "label"
        )
        _, features, targets = map(np.array, zip(*sorted(features_df.collect())))
    return model._replace(
        curve=fit_logistic(features, targets, penalty=1.0, prior=_PRIOR_CALIBRATION)
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add score (from 0 to 1) and hits columns, replacing existing columns with those names.

    Each hit has start and end offsets in code points, the matched term, its edit distance, its
    weight and a context multiplier. Long texts are not truncated. Null or empty text scores the
    same as any text without hits. Rows are scored independently, so duplicates get equal scores.
    """
    scored = repartition_for_parallelism(documents, waves=1).withColumn(
        "hits", _score_texts(model)
    )
    return scored.withColumns(
        {"score": F.col("hits.score"), "hits": F.col("hits.hits")}
    )


def context_factor(window: str, offset: int) -> float:
    """Return the weight multiplier for the term at ``offset`` in ``window``.

    Direct address gets full weight; unaddressed, quoted and reported uses are discounted.
    """
    quote_marks = [
        (match.start() < offset, bool(match["opens"]))
        for match in _QUOTE_MARK_PATTERN.finditer(window)
    ]
    opens_before = (True, True)
    closes_after = (False, False)
    factor = QUOTED if (opens_before, closes_after) in pairwise(quote_marks) else 1.0
    if _SECOND_PERSON_PATTERN.search(window) and factor == 1:
        return factor
    return (
        factor
        * UNADDRESSED
        * (REPORTED if _REPORTED_SPEECH_PATTERN.search(window) else 1)
    )


def _split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into words, normalizing leetspeak and collapsing repeated letters to two."""
    chars = to_code_points([f"{text}\n" for text in texts.to_pylist()])
    normalized = translate(
        chars.values, lambda char: ord(letters_and_digits(char)), np.uint32
    )
    replacements = translate(
        chars.values, lambda char: ord(LEET_SUBSTITUTIONS.get(char, "\0")), np.uint8
    )
    positions = np.flatnonzero(replacements)
    # Consecutive asterisks all use the characters on either side of their run as neighbours.
    is_wildcard = replacements[positions] == ord(WILDCARD)
    is_run_start, is_run_end = (
        ~is_wildcard | (replacements[positions + step] != ord(WILDCARD))
        for step in (-1, 1)
    )
    run_ids = np.cumsum(is_run_start) - 1
    neighbours = np.stack(
        [
            normalized[positions[is_run_start][run_ids] - 1],
            normalized[positions[is_run_end][run_ids] + 1],
        ]
    )
    is_in_word = (normalized[positions] != ord(" ")) | (neighbours != ord(" ")).all(
        axis=0
    )
    positions = positions[is_in_word & (neighbours > ord("9")).any(axis=0)]
    normalized[positions] = replacements[positions]
    words = words_from_code_points(chars, normalized)
    is_repeat = ~run_start_mask(words.vocabulary.values) & (
        words.vocabulary.values != ord(WILDCARD)
    )
    is_repeat[words.vocabulary.bounds[:-1]] = False
    return words._replace(
        vocabulary=words.vocabulary.where(~(is_repeat & np.roll(is_repeat, 1)))
    )


def _select_best_hits(
    words: Words, matches: Matches, match_weights: np.ndarray
) -> tuple[Ragged, Matches]:
    """Return the positions of each text's matched words and the highest-weight match for each."""
    order = np.lexsort((matches.terms, -match_weights, matches.words))
    best = order[run_start_mask(matches.words[order])]
    match_by_word = np.full(len(words.vocabulary.sizes), -1)
    match_by_word[matches.words[best]] = best
    positions = np.flatnonzero((match_by_word >= 0)[words.codes.values])
    match_idx = match_by_word[words.codes.values[positions]]
    positions_by_text = Ragged(
        positions, np.searchsorted(positions, words.codes.bounds)
    )
    return positions_by_text, Matches(*(field[match_idx] for field in matches))


def _context_factors(words: Words, positions: Ragged) -> np.ndarray:
    """Return each hit's context multiplier, using ``CONTEXT_WORDS`` words on either side.

    Windows extend up to the next word on each side, so they include surrounding punctuation.
    """
    ends = np.concatenate([[0], words.ends])
    starts = np.concatenate([words.starts, [len(words.chars.values)]])
    window_starts = ends.take(positions.values - CONTEXT_WORDS, mode="clip")
    window_ends = starts.take(positions.values + CONTEXT_WORDS + 1, mode="clip")
    window_starts = np.maximum(window_starts, words.chars.bounds[positions.owners])
    window_ends = np.minimum(window_ends, words.chars.bounds[positions.owners + 1])
    joined_text = words.chars.values.tobytes().decode("utf-32-le")
    windows = zip(
        window_starts.tolist(),
        window_ends.tolist(),
        words.starts[positions.values].tolist(),
    )
    return np.array(
        [
            context_factor(joined_text[start:end], offset - start)
            for start, end, offset in windows
        ]
    )


def _score_texts(model: ToxicityModel) -> Column:
    lexicon = Lexicon(model.terms)

    def score_batch(texts: pa.Array) -> pa.Array:
        words = _split_normalized_words(texts)
        matches = lexicon.search(words.vocabulary)
        match_weights = model.weights[matches.terms, matches.edits]
        is_relevant = match_weights >= _NEGLIGIBLE_WEIGHT
        positions, hits = _select_best_hits(
            words,
            Matches(*(field[is_relevant] for field in matches)),
            match_weights[is_relevant],
        )
        weights = model.weights[hits.terms, hits.edits]
        context = _context_factors(words, positions)
        raw_scores = np.bincount(positions.owners, weights * context, len(texts))
        # Long texts accumulate spurious hits, so include length as a feature to offset them.
        features = np.column_stack(
            [np.sqrt(raw_scores), (raw_scores > 0) * np.log1p(words.codes.sizes)]
        )
        text_starts = words.chars.bounds[positions.owners]
        hit_fields = {
            "start": words.starts[positions.values] - text_starts,
            "end": words.ends[positions.values] - text_starts,
            "term": pa.array(model.terms, pa.string()).take(hits.terms),
            "edits": hits.edits,
            "weight": weights,
            "context": context,
        }
        result_fields = {
            "score": sigmoid(model.curve.logits(features)),
            "features": features.tolist(),
            "hits": Ragged(
                pa.record_batch(hit_fields).to_struct_array(), positions.bounds
            ).to_arrow(),
        }
        return pa.record_batch(result_fields).to_struct_array()

    return map_texts("text", score_batch, _SCORE_RESULT_TYPE)


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Deduplicate by label and minimum shingle hash, which also catches most near-duplicates."""

    def min_shingle_hash(texts: pa.Array) -> pa.Array:
        shingle_hashes = shingles(split_words(texts, letters_and_digits).hashes())
        min_hashes = [
            hashes.min(initial=np.iinfo(np.uint64).max)
            for hashes in shingle_hashes.lists()
        ]
        return pa.array(np.array(min_hashes).view(np.int64))

    keyed_df = sample.withColumn(
        "shingle", map_texts("text", min_shingle_hash, "bigint")
    )
    return first_per_key(keyed_df, ["shingle", "label"], ["doc_id"]).drop("shingle")


def _iter_labelled_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Words, np.ndarray]]:
    for batch in batches:
        for chunk in slice_texts(batch["text"]):
            yield _split_normalized_words(batch["text"][chunk]), batch["label"][
                chunk
            ].to_numpy()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies, total and toxic, for each word and stem."""
    for words, labels in _iter_labelled_words(batches):
        full_words = pa.array(from_code_points(words.vocabulary), pa.string())
        forms = [(full_words, words.codes)]
        for length in _STEM_LENGTHS:
            prefixes = pc.utf8_slice_codeunits(full_words, 0, length)
            eligible_codes = words.codes.where(
                (words.vocabulary.sizes >= length)[words.codes.values]
            )
            forms.append(
                (pc.binary_join_element_wise(prefixes, STEM_MARK, ""), eligible_codes)
            )
        for term_strings, codes in forms:
            terms = term_strings.dictionary_encode()
            doc_terms = Ragged(
                terms.indices.to_numpy()[codes.values], codes.bounds
            ).distinct()
            n_all = np.bincount(doc_terms.values, minlength=len(terms.dictionary))
            n_toxic = np.bincount(
                doc_terms.values[labels[doc_terms.owners] == 1], minlength=len(n_all)
            )
            counts = pa.record_batch(
                {"term": terms.dictionary, "n_all": n_all, "n_toxic": n_toxic}
            )
            yield counts.filter(n_all > 0)


def _log_likelihood_ratio(base_rate: float) -> Column:
    """Return the log-likelihood ratio of n_toxic / n_all against ``base_rate``.

    The result is 0 if the toxic rate is below the threshold set by ``_MIN_WEIGHT``.
    """
    n_toxic = F.col("n_toxic")
    n_clean = F.col("n_all") - F.col("n_toxic")
    toxic_rate = n_toxic / F.col("n_all")
    clean_llr = F.when(
        n_clean > 0, n_clean * F.log((1 - toxic_rate) / (1 - base_rate))
    ).otherwise(0)
    meets_threshold = toxic_rate >= base_rate + _MIN_WEIGHT * (1 - base_rate)
    return F.when(
        meets_threshold, n_toxic * F.log(toxic_rate / base_rate) + clean_llr
    ).otherwise(0)


def _select_candidate_terms(
    sample: DataFrame, base_rate: float, max_terms: int
) -> tuple[list[str], float]:
    """Return the significantly toxic terms and the log-likelihood ratio threshold used.

    The threshold grows with the number of terms tested, to correct for multiple comparisons.
    """
    counts = (
        sample.mapInArrow(_count_terms, "term string, n_all bigint, n_toxic bigint")
        .groupBy("term")
        .agg(F.sum("n_all").alias("n_all"), F.sum("n_toxic").alias("n_toxic"))
        .where("n_toxic > 1")
    )
    tested_df = materialize(
        counts.select("term", _log_likelihood_ratio(base_rate).alias("surprise")),
        "terms",
    )
    min_llr = math.log(tested_df.count() + 1)
    significant_df = tested_df.where(F.col("surprise") > min_llr).orderBy(
        F.desc("surprise"), "term"
    )
    llr_by_term = dict(significant_df.take(max_terms))
    # Keep a stem only if it scores higher than every word or longer stem that it covers.
    redundant_stems = {
        stem
        for term, llr in llr_by_term.items()
        for stem in {term[:length] + STEM_MARK for length in _STEM_LENGTHS} - {term}
        if llr_by_term.get(stem, math.inf) <= llr
    }
    return sorted(llr_by_term.keys() - redundant_stems), min_llr


def _fit_term_weights(
    sample: DataFrame,
    candidates: Sequence[str],
    known_terms: Sequence[str],
    base_rate: float,
    min_llr: float,
) -> ToxicityModel:
    """Estimate a weight for each term and edit distance from the toxic rate of its occurrences.

    Occurrences between the same two words are deduplicated. This filters out candidates that are
    only rare words in a passage shared by several toxic documents.
    """
    terms, weights, curve = build_lexicon_model([*candidates, *known_terms])
    lexicon = Lexicon(terms)

    def find_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, labels in _iter_labelled_words(batches):
            matches = lexicon.search(words.vocabulary)
            # A word with an exact lexicon match is not a misspelling, so skip its fuzzy matches.
            has_exact_match = np.isin(matches.words, matches.words[matches.edits == 0])
            match_idx = np.flatnonzero((matches.edits == 0) | ~has_exact_match)
            match_idx = match_idx[np.argsort(matches.words[match_idx])]
            word_ids = np.arange(len(words.vocabulary.bounds))
            matches_by_word = Ragged(
                match_idx, np.searchsorted(matches.words[match_idx], word_ids)
            )
            occurrences = matches_by_word.take(words.codes.values)
            text_idx = words.codes.owners[occurrences.owners]
            padded_hashes = np.insert(
                words.hashes().values.view(np.int64), words.codes.bounds, 0
            )
            prev_idx = occurrences.owners + text_idx
            yield pa.record_batch(
                {
                    "term": matches.terms[occurrences.values],
                    "edits": matches.edits[occurrences.values],
                    "between": 31 * padded_hashes[prev_idx]
                    + padded_hashes[prev_idx + 2],
                    "label": labels[text_idx],
                }
            )

    counts = (
        sample.mapInArrow(
            find_occurrences, "term bigint, edits bigint, between bigint, label int"
        )
        .distinct()
        .groupBy("term", "edits")
        .agg(F.count("*").alias("n_all"), F.sum("label").alias("n_toxic"))
        .withColumn("surprise", _log_likelihood_ratio(base_rate))
    )
    is_selected = np.isin(terms, list(known_terms))
    for term, edits, n_all, n_toxic, llr in counts.collect():
        excess_toxic = max(0, n_toxic - base_rate * n_all) / (1 - base_rate)
        prior_count = _PRIOR_SIGHTINGS * weights[term, edits]
        weights[term, edits] = (excess_toxic + prior_count) / (n_all + _PRIOR_SIGHTINGS)
        is_selected[term] |= edits == 0 and llr > min_llr
    selected_terms = [term for term, keep in zip(terms, is_selected) if keep]
    return ToxicityModel(
        selected_terms, np.minimum.accumulate(weights[is_selected], axis=1), curve
    )


def is_held_out(doc_id: Column | str) -> Column:
    """Return whether a document is in the deterministic 20% evaluation split."""
    return F.crc32(F.concat_ws("", doc_id)) % 5 == 0


def run_score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained without the held-out labels."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out("doc_id"))
    return score_toxicity(documents, fit_toxicity_model(documents, labels)).select(
        "doc_id",
        is_held_out("doc_id").alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("hits").alias("n_hits"),
    )
