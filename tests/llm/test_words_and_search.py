import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chirpflow.llm import search, spelling, toxicity
from tests.llm.texts import by_id, documents, odd_texts, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


# Ranked search


def terms_of(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), term) for term in TERM.findall(text or "")]


def ranked_by_hand(texts, items, k):
    found = {i: Counter(terms_of(text)) for i, text in enumerate(texts) if terms_of(text)}
    total, df = sum(map(Counter.total, found.values())), Counter(term for terms in found.values() for term in terms)
    rows = []
    for item, text in enumerate(items):
        scores = []
        for doc, terms in found.items():
            m = 50 + 50 * terms.total() * len(found) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(found) + 2) / (2 * df[t] + 1))) * (10**9 * terms[t] // (1000 * terms[t] + 20 * m))
                for t in {*terms_of(text)} if t in terms
            )
            if score > 0:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return rows


@pytest.mark.parametrize("k, shard, first", [(5, 4_000_000, 256), (3, 500, 2), (50, 2_000, 1)])
def test_search_matches_all_scores(spark, monkeypatch, k, shard, first):
    monkeypatch.setattr(search, "SHARD_TERMS", shard)
    monkeypatch.setattr(search, "FIRST_READING", first)
    texts = odd_texts() + [prose(seed, seed % 50) for seed in range(150)] + [prose(3, 20)] * 5
    items = [prose(200, 12), "RIVER bank, river", None, "", "nothing known 日本語", prose(3, 20)]
    asked = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = search.search(documents(spark, texts), asked, k)
    assert sorted(map(tuple, found.collect())) == ranked_by_hand(texts, items, k)


def test_search_without_documents_or_queries(spark):
    asked = spark.createDataFrame([(1, "river")], "item_id long, text string")
    assert search.search(documents(spark, []), asked).count() == 0
    assert search.search(documents(spark, ["a river"]), asked.filter("false")).count() == 0


# Spelling variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at + 1 :] == b[at + 1 :] if len(a) == len(b) else len(b) == len(a) + 1 and a[at:] == b[at + 1 :])


def variants_by_hand(counts):
    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    rows = set()
    for word, to in form.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, to, root, counts[word], len(near[word]), counts[to] if to else None))
    return rows


def test_variants_match_all_pairs(spark):
    pick, counts = random.Random(5), {"nananana": 9, "anananan": 4, "nanananan": 30, "aaaaa": 3, "aaaaaa": 8, "àéîõü": 5, "àéîõûü": 11}
    for _ in range(60):
        word, n = "".join(pick.choices("abcé", k=pick.randint(5, 9))), pick.randint(3, 9)
        for _ in range(5):
            counts.setdefault(word, n)
            at, n = pick.randint(0, len(word)), n * pick.randint(1, 3)
            word = word[:at] + pick.choice(["", "a", "b", "é"]) + word[at + pick.randint(0, 1) :]
            word += "a" * (5 - len(word))
    found = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {tuple(row) for row in found.collect()} == variants_by_hand(counts)


def test_frequent_words_leave_out_short_and_rare_ones(spark):
    words = ["river"] * 3 + ["four"] * 9 + ["rarer"] * 2 + [None] * 5
    found = spelling.frequent_words(spark.createDataFrame([(w,) for w in words], "word string"))
    assert [tuple(r) for r in found.collect()] == [("river", 3)]
    assert spelling.group_variants(found.filter("false")).count() == 0


def test_pivots_are_the_rarest_two_that_do_not_overlap():
    pick = random.Random(1)
    for _ in range(300):
        rank = [pick.randrange(9) for _ in range(pick.randint(4, 9))]
        prefix = [r <= sorted(rank)[2] for r in rank]
        at, other = spelling.choose_pivots(rank, prefix)
        pairs = [(i, j) for j in range(len(rank)) for i in range(j - 1) if prefix[i] and prefix[j]]
        assert (at, other) in pairs
        assert rank[at] + rank[other] == min(rank[i] + rank[j] for i, j in pairs)


# Toxicity


def test_toxic_sentences_are_found_from_document_labels(spark):
    """Texts made up for the test: some have one sentence with a rude word."""
    def text(seed, toxic):
        sentences = [prose(seed * 20 + i, 8) for i in range(1 + seed % 9)]
        if toxic:
            sentences[seed % len(sentences)] += " you utter nincompoop"
        return ". ".join(sentences)

    toxic = [seed % 4 == 0 for seed in range(400)]
    docs = documents(spark, [text(seed, bad) for seed, bad in enumerate(toxic)] + odd_texts())
    labels = spark.createDataFrame([(i, int(bad)) for i, bad in enumerate(toxic)], "doc_id long, toxic int")
    found = by_id(toxicity.score_toxicity(docs, docs.join(labels, "doc_id").filter("doc_id < 300")))
    assert len(found) == 400 + len(odd_texts())
    for seed in range(300, 400):
        assert (found[seed].score >= 0.5) == toxic[seed]
        assert all("nincompoop" in sentence for sentence in found[seed].offending)
        assert len(found[seed].offending) == toxic[seed]
    assert all(0 <= found[400 + i].score < 0.5 for i in range(len(odd_texts())))


def test_labels_may_be_a_table_of_their_own(spark):
    docs = documents(spark, [prose(i, 20) + " rude" * (i % 3 == 0) for i in range(200)])
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic")).filter("doc_id < 150")
    joined = toxicity.training_texts(docs.join(labels, "doc_id"), None, "doc_id", "text", "toxic")
    apart = toxicity.training_texts(docs, labels, "doc_id", "text", "toxic")
    assert apart[0] == joined[0] and apart[1].tolist() == joined[1].tolist() and len(apart[0]) == 150


def test_without_toxic_examples_nothing_is_toxic(spark):
    docs = documents(spark)
    found = toxicity.score_toxicity(docs.withColumn("score", docs.n_chars), docs.selectExpr("*", "0 toxic"))
    assert {(r.score, len(r.offending)) for r in found.collect()} == {(0.0, 0)}
