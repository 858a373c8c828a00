r"""Format conversations as training text with a loss mask, and parse them back.

A conversation is ``<s>`` followed by ``<|role|>ROLE<|text|>TEXT</s>`` for each turn. Roles and
texts are escaped by doubling backslashes and inserting one after the first character of each
control string, as in ``<\/s>``. This prevents a message from injecting a turn, and is lossless:
removing the escape backslashes restores the original.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from millrace.llm.reply_trees import select_best_paths
from millrace.llm.tasks import configure_python_tasks

BEGIN = "<s>"
ROLE = "<|role|>"
TEXT = "<|text|>"
END = "</s>"
# Special tokens of this chat template, and of other common ones that a tokenizer may recognize.
CONTROL_STRINGS = (
    *(BEGIN, ROLE, TEXT, END),
    *(
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    ),
)
TRAINED_ROLE = "assistant"


def format_conversations(
    messages: DataFrame, paths_per_tree: int = 1, trained_role: str = TRAINED_ROLE
) -> DataFrame:
    """Format the paths that ``reply_trees.select_best_paths`` selects from each reply tree.

    Return one row per path with ``tree_id``, ``branch``, ``branch_score``, ``formatted`` and
    ``loss_mask``. The mask lists the ``start`` and ``end`` (exclusive) code point offsets of each
    ``trained_role`` text. A null role or text is treated as an empty string.
    """
    keys = ("tree_id", "branch")
    window = (
        Window.partitionBy(*keys)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rendered = concat(lit(ROLE), escape(col("role")), lit(TEXT), "text", lit(END))
    end = F.sum(length("rendered")).over(window) + (len(BEGIN) - len(END))
    span = struct((col("end") - length("text")).alias("start"), "end")
    loss_span = when(col("role") == trained_role, span).alias("span")
    turn = struct("position", "rendered", loss_span)
    return (
        select_best_paths(messages, paths_per_tree)
        .withColumn("text", escape(col("text")))
        .withColumn("rendered", rendered)
        .withColumn("end", end)
        .groupBy(*keys, "branch_score")
        .agg(sort_array(collect_list(turn)).alias("turns"))
        .select(
            *keys,
            "branch_score",
            concat_ws("", lit(BEGIN), "turns.rendered").alias("formatted"),
            array_compact("turns.span").alias("loss_mask"),
        )
    )


def parse_conversations(conversations: DataFrame) -> DataFrame:
    """Parse ``formatted`` and ``loss_mask`` into unescaped ``turns`` and ``loss_text`` columns.

    ``turns`` lists each ``role`` and ``text``, and ``loss_text`` concatenates the loss mask spans.
    """

    @arrow_udf("string")
    def extract_loss_text(texts: pa.Array, masks: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), masks.to_pylist())
        joined = [
            "".join(text[span["start"] : span["end"]] for span in mask)
            for text, mask in rows
        ]
        return pa.array(joined, pa.string())

    def parse_turn(turn: Column) -> Column:
        fields = split(turn, f"{re.escape(ROLE)}|{re.escape(TEXT)}")
        return struct(
            unescape(fields[1]).alias("role"), unescape(fields[2]).alias("text")
        )

    configure_python_tasks(conversations.sparkSession)
    turns = transform(array_remove(split("formatted", re.escape(END)), ""), parse_turn)
    loss_text = unescape(extract_loss_text("formatted", "loss_mask"))
    return conversations.withColumns({"turns": turns, "loss_text": loss_text})


def escape(text: Column) -> Column:
    control_pattern = "|".join(map(re.escape, CONTROL_STRINGS))
    return regexp_replace(
        coalesce(text, lit("")), rf"\\|(?={control_pattern}).", r"$0\\"
    )


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"\\(.)", "$1")
