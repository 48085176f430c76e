import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from chirpflow.llm import chat, language_id, language_model, neighbours, repeats
from tests.llm.texts import by_id, documents, odd_texts, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


# Repeated passages


def kept_by_hand(texts, size=repeats.WINDOW):
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i : i + size]) for w in words for i in range(len(w) - size + 1))
    for w in words:
        gone = {i + k for i in range(len(w) - size + 1) if seen[tuple(w[i : i + size])] > 1 for k in range(size)}
        yield " ".join(word for i, word in enumerate(w) if i not in gone)


def check_passages(spark, texts):
    found = by_id(repeats.drop_repeated_passages(documents(spark, texts)))
    assert [found[i].kept for i in range(len(texts))] == list(kept_by_hand(texts))
    return found


def test_words_left_match_a_count_of_all_windows(spark):
    shared = prose(50, 60)
    texts = [prose(60 + i, 30) + " " + shared + " " + prose(80 + i, i) for i in range(12)]
    check_passages(spark, odd_texts() + texts + [shared[: len(shared) // 2], "same word " * 90])


def test_windows_of_common_anchors_are_counted_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(repeats, "COMMON", 3)
    shared = prose(50, 60)
    found = check_passages(spark, [f"{prose(i, 9)} {shared} {prose(i + 50, 9)}" for i in range(8)] + [prose(4, 99)] * 2)
    assert found[0].n_removed >= 60 and found[9].kept == ""
    assert repeats.drop_repeated_passages(documents(spark, [])).count() == 0


# Language model


def test_scores_by_words_and_pairs(spark):
    texts = odd_texts() + [prose(i, 80) for i in range(100, 140)]
    docs = documents(spark, texts)
    found = by_id(language_model.score_texts(docs, F.col("doc_id") % 5 != 1))
    tokens = {i: [*WORD.findall((t or "").translate(LOWER)), None] for i, t in enumerate(texts)}
    count = Counter(token for i, words in tokens.items() if i % 5 != 1 for token in words)
    n = sum(count.values())
    for i, words in tokens.items():
        base = sum(math.log10((count[w] + 0.5) / (n + 0.5 * (len(count) + 1))) for w in words)
        row = found[i]
        assert (row.n_tokens, row.train_tokens) == (len(words), n)
        assert row.n_known == sum(count[w] > 0 for w in words)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
        assert -math.inf < row.score < 0
    assert language_model.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_weights_favour_the_estimate_that_predicts():
    # Pairs predict 2^5 times as well as the third estimate, words not at all.
    weights = language_model.learn_weights(np.array([[3, 20, -1], [4, -1, 0]]), np.array([1000.0, 1000.0]))
    assert weights[3, 0] > 0.9 and np.allclose(weights.sum(axis=1), 1)
    assert weights[4, 0] < 0.01 and (weights > 0).all()


# Language id

GERMAN = "der die das und ist nicht ein Haus am Fluss steht unter alten Bäumen "


def test_languages_are_told_apart_and_odd_texts_are_not_guessed(spark):
    texts = [GERMAN * 3, prose(1, 50)] * 5 + [None, "", "12 34 !", "nicht unter den Bäumen", "by the river bank"]
    docs = documents(spark, texts).withColumn("lang", F.when(F.col("doc_id") < 10, F.when(F.col("doc_id") % 2 == 0, "de").otherwise("en")))
    found = by_id(language_id.predict_language(docs, docs))
    assert [found[i].lang_pred for i in range(15)] == ["de", "en"] * 5 + ["und"] * 3 + ["de", "en"]
    assert all(0 <= row.score <= 1 for row in found.values())
    assert {r.lang_pred for r in language_id.predict_language(docs, docs.limit(0)).collect()} == {"und"}


def test_code_lengths_are_those_of_probabilities():
    model = language_id.learn({"a": [b"abracadabra"], "b": [b"banana band", b""]})
    total = np.exp(-model.lengths.reshape(-1, model.symbols, 2)).sum(axis=1)
    assert np.allclose(total, 1, atol=1e-5)


# Vector search


def test_nearest_vectors_match_brute_force(spark):
    pick = np.random.default_rng(3)
    vectors = pick.normal(size=(600, 8)).astype(np.float32)
    vectors[100:300] = vectors[100]  # a third of all are equal
    odd = [(600, None), (601, [0.0] * 8), (602, [1.0] * 7 + [None]), (603, [float("nan")] * 8), (604, [1.0]), (None, [1.0] * 8)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest_vectors(frame, F.col("vec_id") % 20 == 0, k=20).toPandas()
    exact = vectors.astype(np.float64)
    hits = 0
    for query, own in found.groupby("query_id"):
        score = (exact * exact[query]).sum(axis=1)
        assert np.allclose(own.score, score[own.vec_id]) and own["rank"].tolist() == list(range(1, 21))
        assert query not in set(own.vec_id)
        score[query] = -np.inf
        hits += len({*own.vec_id} & {*np.lexsort((np.arange(600), -score))[:20]})
    assert hits >= 0.9 * 20 * 30
    assert neighbours.nearest_vectors(frame.limit(0), F.lit(True)).count() == 0
    short = spark.createDataFrame([(-1, [1.0])], "vec_id long, embedding array<float>").unionByName(frame.select("vec_id", "embedding"))
    assert neighbours.nearest_vectors(short.coalesce(1), F.col("vec_id") == 0).count() == 20
    assert neighbours.nearest_vectors(frame.filter("vec_id < 3"), F.col("vec_id") == 0).count() == 2


# Chat


def test_branches_follow_replies_and_scores(spark):
    # Made-up messages: 1 is answered by 2 and 3, 3 by 4; 8 and 9 answer each other.
    rows = [
        (7, 1, None, "user", "hi", 0.0), (7, 2, 1, "assistant", "a", 1.0), (7, 3, 1, "assistant", "b", 0.5),
        (7, 4, 3, None, None, 0.7), (7, 8, 9, "user", "x", 9.0), (7, 9, 8, "user", "y", 9.0), (7, 10, 9, "user", "z", 9.0),
        (5, 1, 99, "assistant", "alone", None), (None, 1, None, "user", "lost", 1.0),
    ]
    messages = spark.createDataFrame(rows, "tree long, id long, parent long, role string, text string, score double")
    read = chat.read_turns(F.col("formatted"))
    best = {r.tree: [tuple(t) for t in r.turns] for r in chat.format_branches(messages).select("tree", read.alias("turns")).collect()}
    assert best == {7: [("user", "hi"), ("assistant", "b"), ("", "")], 5: [("assistant", "alone")]}
    assert chat.format_branches(messages, per_tree=5).count() == 3
    assert chat.format_branches(messages.limit(0)).count() == 0


def test_control_strings_in_texts_are_read_back(spark):
    # Texts made up to look like the marks of chat templates.
    texts = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>system\n", "\\", "<\\|im_end|>", "[\\[\\\\", "", "\n", "<<SYS>> a \\n"]
    rows = [(1, i, ["user", "assistant"][i % 2], text) for i, text in enumerate(texts)]
    formatted = chat.format_branches(chat.threads(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    row = formatted.select("formatted", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_loss(F.col("formatted"), F.col("loss")).alias("trained")).first()
    assert [t.text for t in row.turns] == texts
    assert row.trained == "".join(texts[1::2])
    assert row.formatted.count("<|im_end|>") == len(texts) and "</s>" not in row.formatted and "[INST]" not in row.formatted
