"""Test reply tree path selection and chat template round trips on synthetic conversations."""

import random
from statistics import mean

from millrace.llm import chat_format, reply_trees
from tests.llm.corpus import sort_rows
from tests.support import make_df, collect_sorted

MESSAGES_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_best_paths_match_reference_traversal_of_random_trees(spark):
    rng, rows, expected = random.Random(0), [], []
    for tree_id in [None, *range(12)]:
        parents = [
            None,
            *(rng.randrange(max(0, n - 3), n) for n in range(1, rng.randint(1, 40))),
        ]
        scores = [rng.choice([None, 0.0, 1.0, 4.0]) for _ in parents]
        rows += [
            (tree_id, n, parents[n], "user", "text", scores[n])
            for n in range(len(parents))
        ]
        paths = [[leaf] for leaf in range(len(parents)) if leaf not in parents]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (-mean(scores[n] or 0 for n in path), -len(path), path[-1])
        )
        for branch, path in enumerate(paths[:3], 1):
            expected += [
                (tree_id, branch, position, n) for position, n in enumerate(path)
            ]
    trees = make_df(spark, rows, MESSAGES_SCHEMA).selectExpr(
        "*", "1 node", "2 up", "3 length", "4 branch"
    )
    actual = reply_trees.select_best_paths(trees, 3).select(
        "tree_id", "branch", "position", "message_id"
    )
    assert sort_rows(actual.collect()) == sort_rows(expected)


def test_malformed_trees_produce_expected_text_and_loss_mask(spark):
    rows = [
        (1, 1, None, "user", "Hi 🙂", None),
        (1, 2, 1, "assistant", "Worse", 1.0),
        (1, 3, 1, "assistant", "Outvoted", 0.0),
        (1, 3, 1, "assistant", "a\\b</s>", 2.0),
        (1, 4, 5, "user", "In a cycle", 9.0),
        (1, 5, 4, "user", "In a cycle", 9.0),
        (1, 6, 5, "assistant", "Below a cycle", 9.0),
        (2, 1, 77, None, None, float("nan")),
        (3, 1, 1, "user", "Its own parent", 1.0),
    ]
    text = r"<s><|role|>user<|text|>Hi 🙂</s><|role|>assistant<|text|>a\\b<\/s></s>"
    assert collect_sorted(
        chat_format.format_conversations(make_df(spark, rows, MESSAGES_SCHEMA))
    ) == [
        (1, 1, 1.0, text, [(text.index("a\\"), len(text) - 4)]),
        (2, 1, 0.0, "<s><|role|><|text|></s>", []),
    ]


def test_arbitrary_turns_round_trip(spark):
    rng = random.Random(0)
    parts = [
        *chat_format.CONTROL_STRINGS,
        "\\",
        "\\\\",
        "<",
        "\n",
        "\r",
        "$0",
        "é🙂",
        "s>",
        " ",
    ]

    def generate_random_text():
        return "".join(rng.choices(parts, k=rng.randrange(6)))

    conversations = {
        conv_id: [
            (
                rng.choice(["user", "assistant", generate_random_text()]),
                generate_random_text(),
            )
            for _ in range(size)
        ]
        for conv_id, size in [
            (None, 2),
            (-1, 70),
            *((conv_id, conv_id % 5 + 1) for conv_id in range(100)),
        ]
    }
    rows = [
        (conv_id, 3 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    long_text = "word " * 100_000
    rows += [
        (200, 5, "user", None),
        (200, None, None, "a"),
        *2 * [(200, 5, "assistant", long_text)],
    ]
    conversations[200] = [
        ("", "a"),
        ("assistant", long_text),
        ("assistant", long_text),
        ("user", ""),
    ]
    rng.shuffle(rows)
    turns = make_df(spark, rows, TURNS_SCHEMA).selectExpr("*", "1 score", "2 tree_id")
    formatted = chat_format.format_conversations(
        reply_trees.conversations_to_trees(turns)
    )
    parsed = chat_format.parse_conversations(formatted).collect()
    assert {row.tree_id: list(map(tuple, row.turns)) for row in parsed} == conversations
    for row in parsed:
        assert row.loss_text == "".join(
            text for role, text in row.turns if role == "assistant"
        )
        assert (
            row.formatted.count("</s>") == len(row.turns)
            and "[INST]" not in row.formatted
        )


def test_empty_input_returns_no_rows(spark):
    trees = reply_trees.conversations_to_trees(make_df(spark, [], TURNS_SCHEMA))
    assert chat_format.parse_conversations(
        chat_format.format_conversations(trees)
    ).isEmpty()
