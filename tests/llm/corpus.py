"""Small synthetic corpora and helpers for the tests."""

import random
import re

import numpy as np

from tests.support import make_df

DOCS_SCHEMA = "doc_id bigint, text string"
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "doc doc_ found place score kept ids start end length shard piece fingerprint n_words variant "
    "template band license seed bucket doc.doc_id"
).split()


def generate_words(seed, count):
    """Return ``count`` synthetic words, including a few high-frequency stop words."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren sta vu ther ing ou é ñi".split()
    return [
        (
            rng.choice(["the", "of", "and", "to"])
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(2, 3)))
        )
        for _ in range(count)
    ]


def generate_text(seed, count):
    return " ".join(generate_words(seed, count))


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (5, "  Two  words "),
    (6, "It's <s> ▁a▁ b  c  d\n\n e \x00 🙂 漢字 İß <|endoftext|> 12 345 é ́"),
    (7, generate_text(7, 60)),
    (7, generate_text(7, 60)),
    (8, generate_text(8, 40)),
    (8, generate_text(9, 40)),
    (None, generate_text(10, 30)),
    (None, None),
    (-3, "x" * 5000 + " " * 70 + "y"),
    (2**62, generate_text(11, 30_000)),
]


def make_documents_df(spark, rows, clashing=True):
    """Build a multi-partition DataFrame, adding ``CONFLICTING_COLUMNS`` if ``clashing`` is true."""
    docs = make_df(spark, rows, DOCS_SCHEMA).repartition(3)
    return docs.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS * clashing)
    )


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def unpacked(ids):
    return np.frombuffer(ids, "<u4").tolist()


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
