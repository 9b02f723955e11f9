"""Format conversations as prefix trees, so that shared prefixes are trained on only once.

A turn is serialized as ``<turn>ROLE<text>TEXT</turn>`` plus a newline. Roles and texts are escaped
by doubling backslashes and adding one after the '<' of a marker, so they never contain markers.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchloom.llm.batches import (
    SLICE_BYTES,
    Ragged,
    sizes_to_offsets,
    from_lists,
    map_texts,
    concat_ranges,
    slice_texts,
    slice_by_size,
    sanitize_text,
)
from matchloom.llm.tokenizing import (
    Decoder,
    Encoder,
    broadcast_decoder,
    broadcast_encoder,
)
from matchloom.operators.lookup import lookup_join
from matchloom.operators.numbering import number_within_groups
from matchloom.sources.workspace import materialize, temporary_tables

OPEN = "<turn>"
BODY = "<text>"
CLOSE = "</turn>\n"
TRAINED_ROLE = "assistant"

_SLICE_TOKENS = SLICE_BYTES // 4

TREE_SCHEMA = """tree_id bigint, token_ids array<int>, position_ids array<int>,
    loss_mask array<boolean>,
    nodes array<struct<start: int, end: int, attends: array<struct<start: int, end: int>>>>,
    conversations array<struct<conv_id: bigint, part_no: bigint, last_node: int>>,
    ancestors struct<first_part: bigint, last_part: bigint, n_tokens: bigint>"""

_DIGEST_SCHEMA = """conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint,
    loss_sha256 string, formatted_chars bigint"""


class _Turn(NamedTuple):
    written: str
    token_ids: np.ndarray
    loss_mask: np.ndarray


class _PrefixTree:
    """A prefix tree built depth-first from conversations added in sorted order."""

    def __init__(self, offset: int = 0):
        # Token count of the earlier parts, if this tree continues a split conversation.
        self.offset = offset
        self.n_tokens = 0
        self.conversations: list[dict] = []
        self._turns: list[_Turn] = []
        self._nodes: list[dict] = []
        self._positions: list[np.ndarray] = []
        # Node indices of the most recently added conversation.
        self._path: list[int] = []

    def n_shared(self, turns: list[_Turn]) -> int:
        pairs = zip(self._path, turns)
        mismatches = [self._turns[node].written != turn.written for node, turn in pairs]
        return [*mismatches, True].index(True)

    def add(self, conv_key: dict, turns: list[_Turn]) -> None:
        del self._path[self.n_shared(turns) :]
        for turn in turns[len(self._path) :]:
            attends = self._ancestor_intervals()
            depth = self.offset + sum(end - start for start, end in attends)
            start, self.n_tokens = self.n_tokens, self.n_tokens + len(turn.token_ids)
            self._path.append(len(self._nodes))
            self._turns.append(turn)
            self._nodes.append(
                {"start": start, "end": self.n_tokens, "attends": attends}
            )
            self._positions.append(
                np.arange(depth, depth + len(turn.token_ids), dtype=np.int32)
            )
        self.conversations.append(conv_key | {"last_node": self._path[-1]})

    def _ancestor_intervals(self) -> list[tuple[int, int]]:
        if not self._path:
            return []
        parent = self._nodes[self._path[-1]]
        intervals = parent["attends"]
        if intervals and intervals[-1][1] == parent["start"]:
            return [*intervals[:-1], (intervals[-1][0], parent["end"])]
        return [*intervals, (parent["start"], parent["end"])]

    def to_row(self) -> dict:
        last_part = self.conversations[0]["part_no"] - 1
        ancestors = {"first_part": 1, "last_part": last_part, "n_tokens": self.offset}
        return {
            "tree_id": self.conversations[0]["conv_id"],
            "token_ids": np.concatenate(
                [turn.token_ids for turn in self._turns]
            ).astype(np.int32),
            "position_ids": np.concatenate(self._positions),
            "loss_mask": np.concatenate([turn.loss_mask for turn in self._turns]),
            "nodes": self._nodes,
            "conversations": self.conversations,
            "ancestors": ancestors if self.offset else None,
        }


def escape_markers(text: Column | str) -> Column:
    return F.regexp_replace(sanitize_text(text), r"\\|<(?=/?turn>|text>)", r"$0\\")


def unescape_markers(text: Column | str) -> Column:
    return F.regexp_replace(text, r"\\(.)", "$1")


def format_chat_trees(
    turns: DataFrame,
    vocabulary_file: str | None = None,
    max_tokens: int = 16_384,
    max_conversations: int = 1_024,
    max_turns: int = 2_048,
    train_on_close: bool = False,
) -> DataFrame:
    """Merge the conversations in ``turns`` (conv_id, turn, role, text) into prefix trees.

    Returns one ``TREE_SCHEMA`` row per tree. Each node is a turn whose tokens are emitted once, in
    depth-first order. A token's position id is its index in the conversations that contain it. It
    may attend to earlier tokens in its node and to the node's ``attends`` intervals, which cover
    its ancestors. The loss mask covers assistant text and, with ``train_on_close``, the closing
    marker that follows it.

    A conversation with a unique first turn becomes its own tree, and its text is shuffled once. The
    rest are range-partitioned and sorted by their turns, which spreads a very common prefix across
    many tasks. The prefix is emitted again at each partition boundary and whenever a tree would
    exceed ``max_tokens`` or ``max_conversations``; an oversized conversation starts a new tree.

    Only conversations with more than ``max_turns`` turns are split, into parts with part_no
    starting at 1. Unsplit conversations have part_no 0. Each part after the first is a separate
    tree whose position ids continue from the previous part. Its ``ancestors`` field (null in other
    trees) holds the range of earlier parts for its conv_id and their token count. All of its tokens
    may also attend to the tokens visible to the last nodes of those parts.

    A null role or text is treated as empty. Rows are ordered by turn (nulls last), with ties broken
    by role and then text. Duplicate rows are kept as repeated turns. Rows with a null conv_id form
    one conversation. Other columns are ignored, and empty input produces empty output.
    """
    encoder = broadcast_encoder(turns.sparkSession, vocabulary_file)
    schema = to_arrow_schema(StructType.fromDDL(TREE_SCHEMA))

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, n_tokens = [], 0
        conversations = _encode_conversations(batches, encoder(), train_on_close)
        for tree in _merge_into_trees(conversations, max_tokens, max_conversations):
            trees.append(tree.to_row())
            n_tokens += tree.n_tokens
            if n_tokens >= _SLICE_TOKENS:
                yield pa.RecordBatch.from_pylist(trees, schema)
                trees, n_tokens = [], 0
        yield pa.RecordBatch.from_pylist(trees, schema)

    formatted_turns = F.transform(F.sort_array(F.collect_list("turn")), _format_turn)
    conv_key = F.struct("conv_id", "part_no", "offset").alias("name")
    keyed_turns = _split_into_parts(turns, max_turns, encoder).select(conv_key, "turn")
    candidate_keys = _find_shared_prefix_candidates(keyed_turns)
    # Both joins use this grouping key as the join key, so they need no extra shuffle.
    conversations = keyed_turns.groupBy("name").agg(formatted_turns.alias("turns"))
    full_text = F.array_join("turns", "").alias("written")
    path = F.transform("turns", lambda turn: F.xxhash64(turn)).alias("path")
    unique_prefix_df = conversations.join(candidate_keys, "name", "left_anti").select(
        "name.*", full_text
    )
    shared_prefix_df = (
        conversations.join(candidate_keys, "name", "left_semi")
        .select(path, "name.*", full_text)
        .repartitionByRange("offset", "path", "conv_id", "part_no")
        .sortWithinPartitions("offset", "path", "conv_id", "part_no")
        .drop("path")
    )
    return shared_prefix_df.union(unique_prefix_df).mapInArrow(build_trees, TREE_SCHEMA)


def _format_turn(turn: Column) -> Column:
    return F.concat(
        F.lit(OPEN),
        escape_markers(turn.role),
        F.lit(BODY),
        escape_markers(turn.text),
        F.lit(CLOSE),
    )


def _find_shared_prefix_candidates(keyed_turns: DataFrame) -> DataFrame:
    """Materialize the keys of conversations that may share a first turn, comparing only hashes.

    When several rows tie for first position, each is treated as a possible first turn.
    """
    sort_key = F.struct("turn.is_last", "turn.turn").alias("place")
    hashed_turn = F.struct(sort_key, F.xxhash64("turn.role", "turn.text").alias("hash"))
    turn_hashes = keyed_turns.groupBy("name").agg(
        F.sort_array(F.collect_list(hashed_turn)).alias("turns")
    )
    first_turns = F.filter("turns", lambda turn: turn.place == F.col("turns")[0].place)
    with temporary_tables(keyed_turns.sparkSession) as materialize_result:
        first_hashes = turn_hashes.select(
            "name", F.explode(first_turns.hash).alias("hash")
        )
        first_hashes = materialize(first_hashes, "openings")
        duplicate_hashes = first_hashes.groupBy("hash").count().where("count > 1")
        candidates = lookup_join(first_hashes, duplicate_hashes, "hash").dropna(
            subset="count"
        )
        return materialize_result(candidates.select("name"), "shared-openings")


def _split_into_parts(
    turns: DataFrame, max_turns: int, encoder: Callable[[], Encoder]
) -> DataFrame:
    """Split conversations into parts of at most ``max_turns`` turns.

    Returns conv_id, part_no, offset (the token count of all earlier parts) and a sortable turn
    struct. A long conversation is distributed across many tasks.
    """
    sortable_turn = F.struct(
        F.col("turn").isNull().alias("is_last"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    # Wrap conv_id in a struct to make the join key null-safe.
    rows = turns.select(
        "conv_id", F.struct("conv_id").alias("key"), sortable_turn.alias("turn")
    )
    oversized = materialize(
        rows.groupBy("key").count().where(F.col("count") > max_turns), "overlong"
    )
    unsplit_exprs = "conv_id", "0L AS part_no", "0L AS offset", "turn"
    if oversized.isEmpty():
        return rows.selectExpr(*unsplit_exprs)
    flagged = lookup_join(rows, oversized, "key").withColumn(
        "origin", F.spark_partition_id()
    )
    numbered = number_within_groups(
        flagged.dropna(subset="count"), "key", "place", ["turn", "origin"]
    )
    split_turns = numbered.withColumn(
        "part_no", F.expr(f"(place - 1) DIV {max_turns} + 1")
    )
    n_tokens = map_texts(
        _format_turn(F.col("turn")),
        lambda texts: _count_tokens(texts, encoder()),
        "bigint",
    )
    part_sizes = (
        split_turns.withColumn("size", n_tokens)
        .groupBy("key", "part_no")
        .agg(F.sum("size").alias("size"))
    )
    offset = F.sum("size").over(Window.partitionBy("key").orderBy("part_no")) - F.col(
        "size"
    )
    offsets = materialize(
        part_sizes.select("key", "part_no", offset.alias("offset")), "part-offsets"
    )
    parts = lookup_join(split_turns, offsets, ["key", "part_no"]).select(
        "conv_id", "part_no", "offset", "turn"
    )
    return flagged.where("count IS NULL").selectExpr(*unsplit_exprs).union(parts)


def _split_headers_and_texts(turns: Iterable[str]) -> pa.Array:
    split_turns = (turn.partition(BODY) for turn in turns)
    return pa.array(
        [
            segment
            for header, marker, text in split_turns
            for segment in (header + marker, text)
        ]
    )


def _count_tokens(formatted_turns: pa.Array, encoder: Encoder) -> pa.Array:
    """Count the tokens that ``_encode_conversations`` produces for each formatted turn."""
    segments = _split_headers_and_texts(
        turn.removesuffix(CLOSE) for turn in formatted_turns.to_pylist()
    )
    n_close_tokens = len(encoder.encode(pa.array([CLOSE])).values)
    return pa.array(
        encoder.encode(segments).sizes.reshape(-1, 2).sum(axis=1) + n_close_tokens
    )


def _encode_conversations(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, train_on_close: bool
) -> Iterator[tuple[dict, list[_Turn]]]:
    """Tokenize header, text and closing marker separately, so no token spans a loss mask edge."""
    close_ids = encoder.encode(pa.array([CLOSE])).values
    for batch in batches:
        for chunk in slice_texts(batch["written"]):
            conversations = [
                text.split(CLOSE)[:-1] for text in batch["written"][chunk].to_pylist()
            ]
            segments = _split_headers_and_texts(
                turn for turns in conversations for turn in turns
            )
            segment_ids = encoder.encode(segments).lists()
            conv_keys = (
                batch[chunk].select(["conv_id", "part_no", "offset"]).to_pylist()
            )
            for conv_key, formatted_turns in zip(conv_keys, conversations):
                turns = []
                for turn in formatted_turns:
                    turn_segments = [next(segment_ids), next(segment_ids), close_ids]
                    is_trained = turn.startswith(OPEN + TRAINED_ROLE + BODY)
                    segment_masks = [False, is_trained, is_trained and train_on_close]
                    loss_mask = np.repeat(
                        segment_masks, [len(segment) for segment in turn_segments]
                    )
                    turns.append(_Turn(turn, np.concatenate(turn_segments), loss_mask))
                yield conv_key, turns


def _merge_into_trees(
    conversations: Iterator[tuple[dict, list[_Turn]]],
    max_tokens: int,
    max_conversations: int,
) -> Iterator[_PrefixTree]:
    tree = _PrefixTree()
    for conv_key, turns in conversations:
        offset = conv_key.pop("offset")
        # Continuation parts never share nodes: identical turns may have different preceding context.
        n_shared = 0 if offset or tree.offset else tree.n_shared(turns)
        n_new_tokens = sum(len(turn.token_ids) for turn in turns[n_shared:])
        exceeds_max_tokens = (
            n_new_tokens > 0 and tree.n_tokens + n_new_tokens > max_tokens
        )
        is_full = exceeds_max_tokens or len(tree.conversations) >= max_conversations
        if is_full or n_shared == 0:
            if tree.conversations:
                yield tree
            tree = _PrefixTree(offset)
        tree.add(conv_key, turns)
    if tree.conversations:
        yield tree


def read_chat_trees(trees: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """Reconstruct each conversation using only the tokens visible to its last node.

    Returns conv_id, part_no, formatted (the templated text), turns (unescaped role and text) and
    loss_text (the unescaped text covered by the loss mask).
    """
    decoder = broadcast_decoder(trees.sparkSession, vocabulary_file)
    decoded_schema = "conv_id bigint, part_no bigint, formatted string, masked string"

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _decode_trees(batch, decoder())

    def parse_turn(turn: Column) -> Column:
        role = F.substr(F.substring_index(turn, BODY, 1), F.lit(len(OPEN) + 1))
        text = F.substring_index(turn, BODY, -1)
        return F.struct(
            unescape_markers(role).alias("role"), unescape_markers(text).alias("text")
        )

    return trees.mapInArrow(decode_batches, decoded_schema).select(
        "conv_id",
        "part_no",
        "formatted",
        F.transform(F.array_remove(F.split("formatted", CLOSE), ""), parse_turn).alias(
            "turns"
        ),
        unescape_markers("masked").alias("loss_text"),
    )


def _visible_intervals(trees: pa.RecordBatch) -> tuple[Ragged, Ragged]:
    """Return the batch-level start and end token offsets visible to each conversation."""
    last_node_indices = from_lists(trees["conversations"], "last_node")
    node_offsets, token_offsets = (
        sizes_to_offsets(trees[name].value_lengths().to_numpy())[
            last_node_indices.owners
        ]
        for name in ("nodes", "token_ids")
    )
    last_nodes = trees["nodes"].flatten().take(node_offsets + last_node_indices.values)

    def get_endpoints(field_name: str) -> Ragged:
        ancestor_endpoints, bounds = from_lists(last_nodes.field("attends"), field_name)
        endpoints = np.insert(
            ancestor_endpoints, bounds[1:], last_nodes.field(field_name).to_numpy()
        )
        sizes = np.diff(bounds) + 1
        return Ragged(
            endpoints + np.repeat(token_offsets, sizes), sizes_to_offsets(sizes)
        )

    return get_endpoints("start"), get_endpoints("end")


def _decode_trees(trees: pa.RecordBatch, decoder: Decoder) -> Iterator[pa.RecordBatch]:
    token_ids, positions, loss_mask = (
        from_lists(trees[name]).values
        for name in ("token_ids", "position_ids", "loss_mask")
    )
    conv_keys = pa.RecordBatch.from_struct_array(trees["conversations"].flatten())
    (starts, bounds), (ends, _) = _visible_intervals(trees)
    n_tokens = Ragged(ends - starts, bounds).sums()
    for chunk in slice_by_size(n_tokens, _SLICE_TOKENS):
        intervals = slice(bounds[chunk.start], bounds[chunk.stop])
        visible = Ragged(
            concat_ranges(starts[intervals], ends[intervals] - starts[intervals]),
            sizes_to_offsets(n_tokens[chunk]),
        )
        sort_keys = (visible.owners << 32) + positions[visible.values]
        sorted_indices = visible.values[np.argsort(sort_keys, kind="stable")]
        tokens = Ragged(token_ids[sorted_indices], visible.bounds)
        yield pa.record_batch(
            {
                "conv_id": conv_keys["conv_id"][chunk],
                "part_no": conv_keys["part_no"][chunk],
                "formatted": decoder.decode(tokens),
                "masked": decoder.decode(tokens.where(loss_mask[sorted_indices])),
            }
        )


def chat_digests(turns: DataFrame, **limits: int) -> DataFrame:
    """Round-trip ``turns`` through prefix trees and compute checksums of the training input.

    Returns one row per conversation: n_turns, turns_sha256 (over each role and text, each followed
    by a newline), loss_chars and loss_sha256 (over the text covered by the loss mask), and
    formatted_chars. A digest cannot be computed in parallel, so all parts of a split conversation
    are streamed through a single task.
    """
    is_unsplit = F.col("part_no") == 0

    def hash_if_unsplit(text: Column) -> Column:
        return F.when(is_unsplit, F.sha2(text, 256)).otherwise(text)

    newline = F.lit("\n")
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, newline, turn.text, newline)
    )
    contents = read_chat_trees(format_chat_trees(turns, **limits)).select(
        "conv_id",
        "part_no",
        F.size("turns").alias("n_turns"),
        hash_if_unsplit(F.array_join(lines, "")).alias("plain"),
        F.length("loss_text").alias("loss_chars"),
        hash_if_unsplit(F.col("loss_text")).alias("loss_text"),
        F.length("formatted").alias("formatted_chars"),
    )
    materialized = materialize(contents, "chat-digests")
    parts = materialized.where(~is_unsplit).repartition("conv_id")
    sorted_parts = parts.sortWithinPartitions("conv_id", "part_no")
    split_digests = sorted_parts.mapInArrow(_digest_parts, _DIGEST_SCHEMA)
    return split_digests.union(materialized.where(is_unsplit).drop("part_no"))


def _digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        counts = np.zeros((3, 1), np.int64)
        for part in parts:
            turns_hash.update(part["plain"].encode())
            loss_hash.update(part["loss_text"].encode())
            counts[:, 0] += part["n_turns"], part["loss_chars"], part["formatted_chars"]
        yield pa.record_batch(
            {
                "conv_id": pa.array([conv_id], pa.int64()),
                "n_turns": counts[0],
                "turns_sha256": [turns_hash.hexdigest()],
                "loss_chars": counts[1],
                "loss_sha256": [loss_hash.hexdigest()],
                "formatted_chars": counts[2],
            }
        )
