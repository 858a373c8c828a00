"""Test that text pairs with too little word overlap skip the expensive alignment steps."""

import random

from millrace.llm import chaining, passages
from millrace.llm.chaining import Alignment


def test_skips_comparison_matrix_when_texts_share_one_repeated_word(monkeypatch):
    monkeypatch.delattr(chaining.np, "equal")
    words = [1] * 60 + [0] * 70 + [2] * 60
    source = [3] * 80 + [0] * 39 + [4] * 70
    assert not chaining.may_align(words, source, 50, 0.8)


def test_skips_chaining_when_overlap_is_just_below_min_words(monkeypatch):
    monkeypatch.delattr(passages, "collinear_chains")
    words = [1] * 60 + [0] * 49 + [2] * 60
    source = [3] * 40 + [0] * 120
    assert list(passages._iter_alignments(words, source, [], 50, 0.8)) == []


def test_skips_extension_when_surrounding_overlap_is_too_small(monkeypatch):
    monkeypatch.delattr(chaining, "_wavefronts")
    words = [0] * 70 + [1] * 60
    source = [2] * 60 + [0] * 70
    alignment = Alignment(40, 70, 60, 90, 0)
    assert chaining.stretch(words, source, alignment, 50, 0.8) == alignment


def test_word_count_prefilter_does_not_change_alignments(monkeypatch):
    # The texts and their edits are synthetic.
    rng, pairs = random.Random(0), []
    for _ in range(400):
        source = [
            word
            for word in rng.choices(range(30), k=12)
            for _ in range(rng.randint(1, 3))
        ]
        replacements = (
            rng.choices([[word], [], [31], [word, 32]], [9, 1, 1, 1])[0]
            for word in source
        )
        pairs.append((sum(replacements, []), source))

    def align_pairs():
        return [list(passages._iter_alignments(*pair, [], 20, 0.8)) for pair in pairs]

    with_prefilter = align_pairs()
    monkeypatch.setattr(chaining, "_end_bounds", lambda *_: (100, 100))
    monkeypatch.setattr(passages, "may_align", lambda *_: True)
    assert with_prefilter == align_pairs() and 50 < sum(map(bool, with_prefilter)) < 350
