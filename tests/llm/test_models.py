"""Chat formatting, the chain field, boosted trees and what they learn."""

import itertools

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tripintent.llm.boosting import fit
from tripintent.llm.chain_field import ChainField
from tripintent.llm.chats import ChatTemplate, chat_digests, escape, format_chats, unescape
from tripintent.llm.quality import fit_quality, judge_quality
from tripintent.llm.toxicity import fit_toxicity, score_toxicity, without_copies


@given(st.text(alphabet="<\\|im_\na>"), st.text(alphabet="<\\|im_\na>"))
def test_control_strings_are_escaped_reversibly(role, text):
    assert "<|" not in escape(text) and unescape(escape(text)) == text
    assert ChatTemplate().parse("".join(s for s, _ in ChatTemplate().segments(role, text))) == (role, text)


def test_turn_order_and_loss(spark):
    # Made-up chats: a good one, one that starts with an answer, one with nulls.
    rows = [(1, 0, "system", "s"), (1, 1, "user", "hi"), (1, 2, "assistant", "yo<|im_end|>"), (2, 0, "assistant", "a"), (None, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat_digests(format_chats(turns)).collect()}
    assert {k: (r.n_turns, r.loss_chars, r.in_order) for k, r in found.items()} == {1: (3, 12, True), 2: (1, 1, False), None: (1, 0, False)}
    assert chat_digests(format_chats(turns.limit(0))).count() == 0


def test_marginals_equal_sums_over_all_taggings():
    rng = np.random.default_rng(1)
    model, sizes = ChainField(moves=rng.normal(size=(2, 2))), [1, 5, 3, 7]
    scores, starts = rng.normal(size=sum(sizes)), np.zeros(sum(sizes), bool)
    ends = np.cumsum(sizes)
    starts[ends - sizes] = True
    found = model.marginals(scores, starts)[0]
    for a, b in zip(ends - sizes, ends):
        weights = {y: np.exp(scores[a:b] @ y + sum(model.moves[i, j] for i, j in itertools.pairwise(y))) for y in itertools.product((0, 1), repeat=b - a)}
        expected = sum(w * np.array(y) for y, w in weights.items()) / sum(weights.values())
        assert np.allclose(found[a:b], expected)


def test_trees_keep_their_constraints():
    rng = np.random.default_rng(2)
    x = rng.random((800, 3))
    y = (x[:, 0] + 0.3 * np.sin(9 * x[:, 0]) + x[:, 1] + 0.2 * rng.normal(size=800) > 1).astype(float)
    model = fit(x, y, [1, 0, -1])
    assert ((model.probability(x) > 0.5) == y).mean() > 0.85
    line = np.linspace(0, 1, 50)
    for row in x[:20]:
        for column, sign in ((0, 1), (2, -1)):
            moved = np.tile(row, (50, 1))
            moved[:, column] = line
            assert (sign * np.diff(model.margin(moved)) >= -1e-12).all()


def test_held_out_documents_are_judged_right(spark):
    rng = np.random.default_rng(3)
    # Made-up words; "vile..." stands for insults and "###" for page remains.
    words = lambda n, odd: " ".join(odd if odd and k % 9 == 0 else "".join(rng.choice(list("aeionrst"), 6)) for k in range(n))
    rows = [(i, words(80, {0: f"vile{'abcdefgh'[i % 8]}", 1: "###"}.get(i % 5))) for i in range(800)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 != 1), int(i % 5 == 0)) for i in range(800)] + [(None, 1, 1), (3, None, None)],
                                   "doc_id long, quality int, toxic int")
    toxic = score_toxicity(docs, fit_toxicity(docs, labels)).collect()
    assert all((r.score >= 0.3) == (r.row.doc_id < 800 and r.row.doc_id % 5 == 0) for r in toxic)
    kept = {r.row.doc_id: r.kept for r in judge_quality(docs, fit_quality(docs, labels)).collect()}
    assert kept == {i: i < 800 and i % 5 != 1 for i in kept} and len(kept) == 802
    assert fit_quality(docs, labels.limit(0)) is None
    assert score_toxicity(docs, fit_toxicity(docs, labels.limit(0))).count() == 802


def test_only_copies_are_left_out_of_the_toxicity_sample(spark):
    rng = np.random.default_rng(4)
    # Made-up texts that end in the same long word; "vile" stands for insults.
    words = lambda n, odd: ["vile" if odd and k % 9 == 0 else "".join(rng.choice(list("aeionrst"), 6)) for k in range(n)]
    texts = [" ".join([*words(60, i % 4 == 0), "allrightsreserved"]) for i in range(400)]
    folded = [t.encode().split() for t in texts]
    near = [[*t[:30], b"changed", *t[31:]] for t in folded[:50]]
    assert [i for i, _ in without_copies([*folded, *folded[:50], *near, [], [b"one"], []])] == [*range(400), 500, 501]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    assert all((r.score >= 0.5) == (r.row.doc_id % 4 == 0) for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect())
