"""Tests for chat tree formatting, using synthetic conversations."""

import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pytest

from matchloom.llm import chat_trees
from matchloom.llm.tables import CORPUS_SCHEMAS
from matchloom.llm.tokenizing import Decoder, Encoder
from matchloom.sources.workspace import materialize
from tests.llm.support import (
    load_reference_tokenizer,
    generate_text,
    get_vocabulary_path,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, turn, role, text)
        for conv_id, turns in conversations.items()
        for turn, (role, text) in enumerate(turns)
    ]
    turns_df = make_df(spark, CORPUS_SCHEMAS["conversations"], rows[::-1])
    return with_conflicting_columns(
        turns_df, "path", "turns", "written", "name", "hash"
    )


def make_dialogue(*texts):
    return [
        ("assistant" if turn % 2 else "user", text) for turn, text in enumerate(texts)
    ]


def test_deduplicates_shared_prefixes_and_each_path_reproduces_its_conversation(spark):
    conversations = {
        1: make_dialogue("Hi", "Hello", "Why?", "Because."),
        2: make_dialogue("Hi", "Hello", "How?", "Slowly."),
        3: make_dialogue("Hi", "Good day", "Why?"),
        4: make_dialogue("Hi", "Hello"),
        5: make_dialogue("Hi", "Hello"),
    }
    [tree] = chat_trees.format_chat_trees(make_turns_df(spark, conversations)).collect()
    decode = load_reference_tokenizer().decode
    assert len(tree.nodes) == 8 and decode(tree.token_ids).count("Hello") == 1
    assert [node.start for node in tree.nodes] == [
        0,
        *(node.end for node in tree.nodes[:-1]),
    ]
    assert sorted(conv_id for conv_id, _, _ in tree.conversations) == list(
        conversations
    )
    for conv_id, _, last_node in tree.conversations:
        node, turns = tree.nodes[last_node], conversations[conv_id]
        attended = [
            i for span in [*node.attends, node] for i in range(span.start, span.end)
        ]
        expected_text = "".join(
            f"<turn>{role}<text>{text}</turn>\n" for role, text in turns
        )
        assert decode([tree.token_ids[i] for i in attended]) == expected_text
        assert [tree.position_ids[i] for i in attended] == list(range(len(attended)))
        loss_text = decode([tree.token_ids[i] for i in attended if tree.loss_mask[i]])
        assert loss_text == "".join(text for _, text in turns[1::2])


def test_groups_conversations_by_first_turn_with_tied_or_null_turn_numbers(spark):
    rows = [(1, 0, "user", "Hi"), (None, None, "user", "Hi"), (2, 0, "user", "Alone")]
    rows += [(3, 5, "user", text) for text in ("Hi", "So", "Then", "Yes")] + [
        (2, 1, "user", "Hi")
    ]
    trees_df = chat_trees.format_chat_trees(
        make_df(spark, CORPUS_SCHEMAS["conversations"], rows)
    )
    conv_ids_per_tree = [
        {row.conv_id for row in tree.conversations} for tree in trees_df.collect()
    ]
    assert sorted(conv_ids_per_tree, key=len) == [{2}, {None, 1, 3}]


def test_round_trip_with_control_strings_and_skewed_first_turn(spark, as_if_large):
    rng = random.Random(1)
    fragments = [
        "<turn>",
        "</turn>",
        "<text>",
        "\\",
        "\\\\",
        "<",
        "/turn>",
        "\n",
        "😀",
        " ",
        "<|endoftext|>",
    ]

    def fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    conversations = {
        n: [(fuzz_text(), fuzz_text()), *make_dialogue(fuzz_text(), fuzz_text())]
        for n in range(99)
    }
    conversations |= {
        -n: make_dialogue("Hi", generate_text(rng, n % 9)) for n in range(1, 200)
    }
    conversations[1_000] = make_dialogue(
        "Hi", generate_text(rng, 30_000), *["more"] * 500
    )
    trees_df = chat_trees.format_chat_trees(
        make_turns_df(spark, conversations), max_tokens=300, max_conversations=10
    )
    for tree in trees_df.collect():
        assert len(tree.conversations) <= (10 if len(tree.token_ids) <= 300 else 1)
    decoded_rows = chat_trees.read_chat_trees(trees_df).collect()
    assert len(decoded_rows) == len(conversations)
    for row in decoded_rows:
        assert [tuple(turn) for turn in row.turns] == conversations[row.conv_id]
        assert row.loss_text == "".join(
            text for role, text in row.turns if role == "assistant"
        )
        assert row.formatted.count("</turn>") == len(row.turns)


def test_digests_handle_nulls_ties_and_duplicate_rows(spark):
    rows = [(None, None, "user", "last"), (None, 1, "user", "b"), (None, 0, None, None)]
    rows += [(None, 1, "assistant", "é")] * 2
    digests_df = chat_trees.chat_digests(
        make_df(spark, CORPUS_SCHEMAS["conversations"], rows)
    )
    plain_text = "\n\nassistant\né\nassistant\né\nuser\nb\nuser\nlast\n"
    turns_hash, loss_hash = (
        hashlib.sha256(text.encode()).hexdigest() for text in (plain_text, "éé")
    )
    assert_rows(
        digests_df, [(None, 5, turns_hash, 2, loss_hash, len(plain_text) + 5 * 18)]
    )


def test_splits_skewed_conversation_without_data_loss(spark, as_if_large):
    conversations = {
        conv_id: make_dialogue("0", "1", "2", "3") for conv_id in range(50)
    }
    conversations[None] = make_dialogue(*map(str, range(101)))
    turns_df = make_turns_df(spark, conversations)
    parts_df = chat_trees.read_chat_trees(
        chat_trees.format_chat_trees(turns_df, max_turns=4)
    )
    sizes_df = parts_df.where("conv_id IS NULL").selectExpr("part_no", "size(turns)")
    assert_rows(sizes_df, [*((part_no, 4) for part_no in range(1, 26)), (26, 1)])
    unsplit_digests = chat_trees.chat_digests(turns_df).collect()
    assert_rows(chat_trees.chat_digests(turns_df, max_turns=4), unsplit_digests)


def test_later_parts_continue_ancestor_positions_and_are_not_merged(spark):
    texts = ["Hi", "Hello </turn> \\ 😀"] * 3 + ["Bye"]
    turns_df = make_turns_df(
        spark, {None: make_dialogue(*texts), 1: make_dialogue(*texts[:2])}
    )
    [unsplit_tree] = chat_trees.format_chat_trees(turns_df).collect()
    trees = chat_trees.format_chat_trees(turns_df, max_turns=2).collect()
    trees.sort(key=lambda tree: tree.conversations[0].part_no)
    assert [
        pos for tree in trees for pos in tree.position_ids
    ] == unsplit_tree.position_ids
    assert [
        token for tree in trees for token in tree.token_ids
    ] == unsplit_tree.token_ids
    assert [len(tree.conversations) for tree in trees] == [2, 1, 1, 1]
    expected_ancestors = [(1, last, trees[last].position_ids[0]) for last in (1, 2, 3)]
    assert [tree.ancestors for tree in trees] == [None, *expected_ancestors]


def test_train_on_close_includes_closing_marker_in_loss(spark):
    turns_df = make_turns_df(spark, {1: make_dialogue("Hi", "Hello")})
    trees_df = chat_trees.format_chat_trees(turns_df, train_on_close=True)
    assert chat_trees.read_chat_trees(trees_df).first().loss_text == "Hello</turn>\n"


def test_empty_input_returns_no_rows(spark):
    assert chat_trees.chat_digests(make_turns_df(spark, {})).count() == 0


def test_materialized_trees_round_trip(spark):
    conversations = {
        1: make_dialogue("Hi", "Hello"),
        2: make_dialogue("Hi", "", "Well?"),
        3: make_dialogue(""),
    }
    trees_df = materialize(
        chat_trees.format_chat_trees(make_turns_df(spark, conversations)), "trees"
    )
    decoded_rows = chat_trees.read_chat_trees(trees_df).collect()
    assert {
        row.conv_id: list(map(tuple, row.turns)) for row in decoded_rows
    } == conversations


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_decoder_matches_reference_tokenizer(name):
    unicode_sample = "".join(map(chr, [*range(0x900), *range(0xE000, 0x110000, 0x400)]))
    tokenizer_json = Path(get_vocabulary_path(name)).read_text(encoding="utf-8")
    encoded = Encoder(tokenizer_json).encode(
        pa.array(["", unicode_sample, " a  b <|endoftext|>", "中文", ""])
    )
    reference = load_reference_tokenizer(name)
    expected = [
        reference.decode(ids.tolist(), skip_special_tokens=False)
        for ids in encoded.lists()
    ]
    assert Decoder(tokenizer_json).decode(encoded).to_pylist() == expected
