import hashlib
import random

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    run_reference_sql,
    with_conflicting_columns,
)
from tiffin.llm import chat, queries
from tiffin.llm.chat_digests import digest_conversations
from tiffin.llm.reply_trees import as_reply_chains, select_best_branches

# All chat turns in this file are synthetic test data.
MESSAGE_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_best_branches(spark, messages, per_tree):
    messages_df = with_conflicting_columns(
        spark.createDataFrame(messages, MESSAGE_SCHEMA)
    )
    branches_df = select_best_branches(messages_df, per_tree).select(
        "tree_id", "branch", "turn", "text"
    )
    return to_multiset(branches_df.collect())


def brute_force_branches(messages, per_tree):
    for tree_id in {message[0] for message in messages}:
        nodes = {message[1]: message for message in messages if message[0] == tree_id}
        paths = [
            [nodes[leaf]]
            for leaf in nodes.keys() - {message[2] for message in nodes.values()}
        ]
        for path in paths:
            while path[0][2] in nodes:
                path.insert(0, nodes[path[0][2]])
        paths.sort(
            key=lambda p: (-sum(m[5] or 0 for m in p) / len(p), -len(p), p[-1][1])
        )
        for branch, path in enumerate(paths[:per_tree], 1):
            yield from (
                (tree_id, branch, turn, message[4]) for turn, message in enumerate(path)
            )


def format_turns(spark, turns, **options):
    turns_df = with_conflicting_columns(spark.createDataFrame(turns, TURN_SCHEMA))
    branches_df = with_conflicting_columns(
        select_best_branches(as_reply_chains(turns_df))
    )
    return chat.format_conversations(branches_df, **options)


@pytest.mark.parametrize("per_tree", [1, 1000])
def test_best_branches_match_brute_force(spark, per_tree):
    rng = random.Random(1)
    scores = [None, 0.0, 1.0, 1.0, -2.0]
    messages = [
        (
            tree_id,
            n,
            rng.choice([None, -1, *list(range(n)) * 2]),
            "user",
            f"{n}",
            rng.choice(scores),
        )
        for tree_id in [None, *range(12)]
        for n in range(rng.randint(1, 25))
    ]
    messages += [(100, n, n - 1, "user", f"{n}", 1.0) for n in range(37)]
    messages += [
        (101, n, 0 if n else None, "user", f"{n}", float(n % 5)) for n in range(300)
    ]
    assert collect_best_branches(spark, messages, per_tree) == to_multiset(
        brute_force_branches(messages, per_tree)
    )


def test_drops_cycles_duplicates_and_null_message_ids(spark, as_if_large):
    valid = [(1, 1, None, "user", "root", 0.0), (1, 2, 1, "assistant", "better", 2.0)]
    cyclic = [
        (1, n, parent, "user", "lost", 9.0)
        for n, parent in [(3, 4), (4, 3), (5, 4), (6, 6)]
    ]
    edge_cases = [
        valid[0],
        (1, 2, 1, "assistant", "worse", 1.0),
        (1, None, 2, "user", "no id", 9.0),
    ]
    assert collect_best_branches(spark, valid + cyclic + edge_cases, 5) == to_multiset(
        brute_force_branches(valid, 5)
    )


def test_template_and_loss_spans(spark):
    turns = [
        (1, 1, "assistant", "né </turn>"),
        (1, 0, "user", r"### \ hi"),
        (1, None, None, None),
    ]
    [row] = format_turns(spark, turns).collect()
    assert row.text.splitlines() == [
        r"### user: \H \B hi</turn>",
        r"### assistant: né \E</turn>",
        r"### : </turn>",
    ]
    [(start, length)] = row.loss_spans
    assert row.text.encode()[start : start + length].decode() == r"né \E"


def test_arbitrary_roles_and_texts_round_trip(spark):
    rng = random.Random(2)
    fragments = ["###", "</turn>", "</", "turn>", ": ", "### user: ", *"\\#\n: BHECé"]
    random_text = lambda: "".join(rng.choices(fragments, k=rng.randrange(7)))
    conversations = {
        conv_id: [
            (rng.choice(["assistant", random_text()]), random_text())
            for _ in range(rng.randint(1, 4))
        ]
        for conv_id in range(300)
    }
    conversations[None] = [
        ("assistant", text) for text in [*EDGE_CASE_TEXTS, "#" * 1_000_001]
    ]
    turns = [
        (conv_id, n, *turn)
        for conv_id, conv_turns in conversations.items()
        for n, turn in enumerate(conv_turns)
    ]
    conversations[-1] = [
        ("assistant", "again"),
        ("assistant", "again"),
        ("user", "tied"),
    ]
    turns += [(-1, 0, *turn) for turn in reversed(conversations[-1])]

    text = col("text")
    parsed_columns = [
        "tree_id",
        chat.parse_turns(text),
        chat.extract_loss_text(text, col("loss_spans")),
    ]
    rows = format_turns(spark, turns).select(*parsed_columns).collect()
    assert len(rows) == len(conversations)
    for conv_id, parsed_turns, loss_text in rows:
        assert parsed_turns == [
            (role, text or "") for role, text in conversations[conv_id]
        ]
        assert loss_text == "".join(
            text or "" for role, text in conversations[conv_id] if role == "assistant"
        )


def test_splits_long_conversation_without_data_loss(spark, as_if_large):
    conversation = [(("user", "assistant")[n % 2], f"né {n}") for n in range(15)]
    turns = [(None, n, *turn) for n, turn in enumerate(conversation)]
    turns += [(None, None, "assistant", "again")] * 10 + [(1, 0, "user", "short")]
    conversation += [("assistant", "again")] * 10
    parts_df = format_turns(
        spark, random.Random(3).sample(turns, len(turns)), part_turns=4
    )

    part_rows = parts_df.filter("tree_id is null").orderBy("part").collect()
    text = "".join(f"### {role}: {body}</turn>\n" for role, body in conversation)
    assert [(row.part, row.n_parts) for row in part_rows] == [(n, 7) for n in range(7)]
    assert "".join(row.text for row in part_rows) == text

    sha256 = lambda content: hashlib.sha256(content.encode()).hexdigest()
    transcript = "".join(f"{role}\n{body}\n" for role, body in conversation)
    loss_text = "".join(body for role, body in conversation if role == "assistant")
    assert to_multiset(digest_conversations(parts_df).collect()) == to_multiset(
        [
            (
                None,
                1,
                25,
                len(loss_text),
                len(text),
                sha256(transcript),
                sha256(loss_text),
            ),
            (1, 1, 1, 0, 23, sha256("user\nshort\n"), sha256("")),
        ]
    )


def test_empty_table(spark):
    empty_df = format_turns(spark, [])
    assert empty_df.collect() == []
    assert digest_conversations(empty_df).collect() == []


def test_digests_match_reference_sql(spark, sample_dir):
    actual_df = queries.chat_digests(
        spark.read.parquet(f"{sample_dir}/conversations.parquet")
    )
    expected = run_reference_sql("chat_digests", sample_dir, "conversations")
    assert to_multiset(actual_df.drop("formatted_chars").collect()) == expected
