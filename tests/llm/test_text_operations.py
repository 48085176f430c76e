import hashlib
import itertools
import os
import random
import re
from collections import Counter

import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from chirpflow.llm import bpe, components, lines, mixing, queries, quality, simhash, text
from tests.llm.texts import by_id, documents, odd_texts, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


# Token ids


def test_token_ids_match_a_byte_level_encoder_and_decode_to_the_text(spark):
    path = queries.vocabulary_path()
    with open(path, "rb") as file:
        ranks = bpe.parse_ranks(file.read())
    encoder = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec = bpe.Codec(spark, path)
    docs = documents(spark).withColumn("ids", F.lit("clash"))
    found = docs.select("doc_id", "text", codec.encode(F.col("text")).alias("ids"))
    found = found.withColumn("decoded", codec.decode(F.col("ids")))
    for row in found.collect():
        want = encoder.encode_ordinary(row.text or "")
        assert bytes(row.ids) == b"".join(i.to_bytes(4, "little") for i in want)
        assert bytes(row.decoded) == (row.text or "").encode()
    assert documents(spark, []).select(codec.encode(F.col("text"))).count() == 0


# Source mix


def mixed(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, taken string")
    return mixing.mix(docs, **options).collect()


def test_mix_meets_targets_and_repeats_itself(spark):
    rows = [(i, ["a", "b", None, "tiny"][min(i % 5, 3) if i < 20 else i % 3], 1 + i * 7 % 50, "x") for i in range(3000)]
    found = mixed(spark, rows)
    assert sorted(map(str, found)) == sorted(map(str, mixed(spark, rows[::-1])))
    assert len(found) == len(rows)
    taken, size, target = Counter(), Counter(), {}
    for row in found:
        assert 0 <= row.taken <= 3 * row["size"]
        taken[row.source] += row.taken
        size[row.source] += row["size"]
        target[row.source] = row.target
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    weights = {"a": 1, "b": 2, "tiny": 3, None: 1}
    for source in size:
        assert abs(taken[source] - target[source]) <= 1
        assert target[source] <= 3 * size[source] + 1e-6
    assert target["tiny"] == 3 * size["tiny"]
    assert target["b"] / target["a"] == pytest.approx(weights["b"] / weights["a"])


def test_mix_of_odd_tables(spark):
    assert mixed(spark, []) == []
    assert [r.taken for r in mixed(spark, [(1, None, None, None), (None, None, 0, None)])] == [0, 0]
    same = mixed(spark, [(1, "a", 5, None)] * 4)
    assert sum(r.taken for r in same) == 20


def test_better_documents_are_taken_more_often(spark):
    docs = spark.range(4000).selectExpr("id doc_id", "if(id < 2000, 'a', 'b') source", "10L size", "id % 2 good")
    found = mixing.mix(docs, quality=mixing.quality_weight(F.col("good")), weights=(1, 3)).filter("source = 'a'")
    good, poor = (found.filter(f"good = {g}").agg(F.sum("taken")).first()[0] for g in (1, 0))
    assert good > 1.5 * poor > 0


def test_the_corpus_takes_better_documents_more_often(spark, tmp_path):
    ids = spark.range(4000)
    ids.selectExpr("id doc_id", "int(id % 2) quality").write.parquet(f"{tmp_path}/labels.parquet")
    docs = ids.selectExpr("id doc_id", "'some words of text' text", "'en' lang", "if(id < 2000, 'a', 'b') source", "18L n_chars")
    found = corpus_pipeline.mix_sources(spark, docs, str(tmp_path))
    assert found.columns == docs.columns
    good, poor = (found.filter(f"source = 'a' and doc_id % 2 = {g}").count() for g in (1, 0))
    assert good > 1.5 * poor > 0


def test_mixed_documents_are_whole_and_end_nearest_the_target(spark):
    docs = documents(spark)
    found = mixing.mixed_documents(docs)
    assert found.columns == docs.columns
    assert {r.text for r in found.collect()} <= {*odd_texts()}
    size = text.word_count(F.col("text")).alias("size")
    target = {r.source: r.target for r in mixing.mix(docs.select("doc_id", "source", size)).collect()}
    total = {r.source: r["size"] for r in found.groupBy("source").agg(F.sum(size).alias("size")).collect()}
    longest = {r.source: r["size"] for r in docs.groupBy("source").agg(F.max(size).alias("size")).collect()}
    for source in target:
        assert abs(total.get(source, 0) - target[source]) <= longest[source] / 2 + 1


def test_texts_stay_out_of_the_mix_and_repeated_rows_come_as_often(spark):
    docs = documents(spark, [prose(i, 50) for i in range(20)]).withColumn("source", F.lit("a"))
    docs, seen = docs.union(docs), []
    found = mixing.mixed_documents(docs, F.col("weight"), labelled=lambda slim: seen.append(slim.columns) or slim.withColumn("weight", F.lit(2.0)))
    assert {r["count"] for r in found.groupBy("doc_id", "text").count().collect()} == {2}
    assert len(seen) == 1 and "text" not in seen[0]


# Near-duplicate documents


def simhash_of(value):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), value or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_match_all_pairs(spark):
    texts = odd_texts() + [prose(9, 300), prose(9, 300) + " end", "SOME words", "some  WORDS "]
    found = by_id(simhash.group_documents(documents(spark, texts)))
    prints = {i: simhash_of(value) for i, value in enumerate(texts)}
    assert {i: row.simhash % 2**64 for i, row in found.items()} == prints
    smallest = {i: i for i in prints}
    for _ in prints:
        for a, b in itertools.permutations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                smallest[a] = min(smallest[a], smallest[b])
    assert {i: row.component_id for i, row in found.items()} == smallest


def test_every_pair_within_two_bits_is_joined_and_no_other(spark):
    base = 0x8123456789ABCDEF
    flips = [0, *(1 << b for b in (0, 7, 63)), *((1 << a) + (1 << b) for a, b in ((0, 7), (1, 62), (30, 33), (5, 63)))]
    values = {base ^ f for f in flips} | {base ^ 0b111 << 20, 0, ~0 % 2**64}
    nodes = [(v - 2**64 if v >> 63 else v, i) for i, v in enumerate(sorted(values))]
    frame = spark.createDataFrame(nodes, "simhash long, node long")
    found = by_id(components.connected_components(simhash.links_within_two_bits(frame)), "node")
    for (x, i), (y, j) in itertools.combinations(nodes, 2):
        if ((x ^ y) % 2**64).bit_count() <= 2:
            assert found[i].component == found[j].component
    near = {i for v, i in nodes if ((v % 2**64) ^ base).bit_count() <= 2}
    assert set(found) == near


@pytest.mark.parametrize("v_bits", list(itertools.combinations(range(0, 64, 5), 2)))
def test_some_table_ignores_any_two_bits(v_bits):
    assert any(not mask % 2**64 >> v_bits[0] & 1 and not mask % 2**64 >> v_bits[1] & 1 for mask in simhash.table_masks())


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(60)]
    star = [(1000, i) for i in range(100, 400)]
    frame = spark.createDataFrame(chain + star + [(5, 5), (3, 2)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(frame).collect()}
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in [1000, *range(100, 400)]}
    assert components.connected_components(frame.limit(0)).count() == 0


def test_one_near_duplicate_stays(spark):
    docs = documents(spark, [prose(9, 300), prose(8, 300), prose(9, 300), None, ""])
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [0, 1, 3]


# Quality


def statistics_of(value):
    words = WORD.findall(value or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    with_word = [line for line in (value or "").split("\n") if WORD.search(line)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", value or "")),
        len(with_word) - len(set(with_word)), len(repeated),
    )


def test_text_statistics_match_plain_counts(spark):
    texts = odd_texts() + [" ".join(map(str, [*range(20), *range(5, 14), *range(9), 3, *range(2, 12)]))]
    found = by_id(quality.judge_documents(documents(spark, texts), ["doc_id", "source"]))
    for i, value in enumerate(texts):
        row = found[i]
        got = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert got == statistics_of(value), value and value[:50]
        assert row.base_failed == (got[0] < 20 or 100 * got[4] > 30 * got[0])
        assert not (row.base_failed and row.kept)
    assert found[9].kept and found[11].kept and not found[8].kept


def test_rules_reject_junk_whatever_their_order(spark):
    junk = [prose(1, 50).upper(), prose(1, 50).replace(" ", " | "), "12 34 5,6 " * 9 + prose(2, 10), "\n".join(["a b"] * 4 + [prose(3, 6)])]
    docs = quality.text_statistics(documents(spark, [*junk, prose(4, 50)]), ["doc_id", "text"])
    rules = quality.rejection_rules()
    assert set(quality.rank_rules(docs, rules)) == set(rules)
    for order in (list(rules), list(rules)[::-1]):
        assert [r[0] for r in docs.orderBy("doc_id").select(quality.passes(rules, order)).collect()] == [False] * 4 + [True]


# Lines


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def is_near(a, b, chars_per_edit=20, most_edits=30):
    edits = min(min(len(a), len(b)) // chars_per_edit, most_edits)
    return edits > 0 and abs(len(a) - len(b)) <= edits and distance(a, b) <= edits


def kept_by_hand(texts, *limits):
    first = {}
    for doc, value in enumerate(texts):
        for at, line in enumerate((value or "").split("\n")):
            if WORD.search(line):
                first.setdefault(line, (doc, at))
    seen = sorted(first, key=first.get)
    stay = {first[b] for i, b in enumerate(seen) if not any(is_near(a, b, *limits) for a in seen[:i])}
    return {
        doc: [at for at, line in enumerate((value or "").split("\n")) if not WORD.search(line) or (doc, at) in stay]
        for doc, value in enumerate(texts)
    }


LINE = "a line that many pages share, number 000"
NEAR = [LINE, LINE[:-1] + "1", LINE[:-2] + "22", "A" + LINE[1:], LINE[1:], LINE + ".", LINE[:9] + "X" + LINE[9:], LINE[:20] + LINE[21:], "short", "short"]


def edited(line, n, seed):
    """``line`` after ``n`` edits, spread evenly so that the runs between them are short."""
    pick, letters = random.Random(seed), list(line)
    for i in range(n, 0, -1):
        at = i * len(line) // (n + 1)
        letters[at : at + pick.randint(0, 1)] = pick.choice(["", "é", "🎉"])
    return "".join(letters)


def test_lines_that_stay_match_all_pairs(spark):
    texts = [None, "", *NEAR, "\n".join(NEAR[::-1]), prose(5, 30) + "\n" + prose(5, 30), prose(5, 30)[:-1]]
    for seed, size in enumerate([20, 21, 39, 40, 41, 60, 79, 80, 100, 119, 140, 199, 200, 241, 300, 420]):
        line = prose(seed + 10, 120)[:size]
        texts += [line, *[edited(line, size // 20 + more, seed + more) for more in (-1, 0, 0, 1)]]
    docs = documents(spark, texts)
    found = {r.doc_id: r.stay for r in lines.first_lines(docs.select("doc_id", "text"), 20, 30).collect()}
    want = kept_by_hand(texts)
    for doc, value in enumerate(texts):
        with_words = [at for at in want[doc] if WORD.search((value or "").split("\n")[at])]
        assert found.get(doc, []) == with_words, (doc, value)


def test_short_lines_that_repeat_go_and_blank_ones_stay(spark):
    found = by_id(lines.drop_repeated_lines(documents(spark, ["Share\n\nnews", "Share\n\nShare it\n \nnews"])))
    assert [found[i].text for i in (0, 1)] == ["Share\n\nnews", "\nShare it\n "]


def test_repeated_lines_leave_the_text(spark):
    texts = odd_texts()
    docs = documents(spark, texts).withColumn("kept", F.lit("clash"))
    left = lines.drop_repeated_lines(docs)
    assert left.columns == docs.columns
    want = kept_by_hand([t if t and len(t) < 9000 else "" for t in texts])
    found = by_id(left)
    assert len(found) == len(texts)
    for i, value in enumerate(texts):
        if value is None or len(value) < 9000:
            assert found[i].text == (value and "\n".join(value.split("\n")[at] for at in want[i]))
    counts = by_id(lines.repeated_lines(documents(spark, texts)))
    assert (counts[8].n_lines, counts[8].n_removed, counts[8].kept_lines) == (30, 29, [0])
    assert lines.repeated_lines(documents(spark, [])).count() == 0


def test_texts_of_one_id_keep_their_own_lines(spark):
    docs = spark.createDataFrame([(1, "first text"), (1, "second text"), (2, "first text\nthird text"), (1, "first text")], "doc_id long, text string")
    left = sorted((r.doc_id, r.text) for r in lines.drop_repeated_lines(docs).collect())
    assert left == [(1, "first text"), (1, "first text"), (1, "second text"), (2, "third text")]


def test_a_shared_opening_does_not_make_all_lines_meet(spark, monkeypatch):
    opening, compared = prose(1, 40)[:150], []
    pick = random.Random(1)
    docs = documents(spark, [opening + "".join(pick.choices("abcdefghij ", k=60)) for _ in range(2000)])
    plain = lines.near_lines
    monkeypatch.setattr(lines, "near_lines", lambda pairs, *rest: compared.append(pairs.count()) or plain(pairs, *rest))
    assert lines.repeated_lines(docs).agg({"n_removed": "sum"}).first()[0] == 0
    assert sum(compared) < 100_000


@pytest.mark.parametrize("limits", [(20, 4), (20, 30), (40, 3)])
def test_variants_of_one_line_leave_the_first(spark, limits):
    """Many lines that differ in a number, so that their segments are common, and one that differs more."""
    texts = [f"{LINE[:-3]}{n:03d}" for n in range(300)] + [LINE[:-9] + "something else"]
    found = {r.doc_id: r.stay for r in lines.first_lines(documents(spark, texts).select("doc_id", "text"), *limits).collect()}
    want = kept_by_hand(texts, *limits)
    assert found == {doc: stay for doc, stay in want.items() if stay}


def test_variants_too_far_apart_are_not_compared_one_by_one(spark, monkeypatch):
    """One line with other words put in at four places, so that any two variants share most segments."""
    words, compared, pick = prose(4, 80).split(), [], random.Random(4)
    texts = []
    for _ in range(300):
        line = list(words)
        for at in pick.sample(range(80), 4):
            line[at] = "".join(pick.choices("qxzjkvwy", k=7))
        texts.append(" ".join(line))
    plain = lines.near_lines
    monkeypatch.setattr(lines, "near_lines", lambda pairs, *rest: compared.append(pairs.count()) or plain(pairs, *rest))
    assert lines.repeated_lines(documents(spark, texts)).agg({"n_removed": "sum"}).first()[0] == 0
    assert sum(compared) < 3000


def test_lines_with_other_letters_are_not_compared_one_by_one(spark, monkeypatch):
    """One line with eight letters put in at some place, which are few letter pairs."""
    words, compared, texts = prose(4, 80).split(), [], []
    for n in range(300):
        first, second = "BCDFGHJKLMNPQRSTVWXZ"[n % 10 * 2 :][:2]
        texts.append(" ".join(words[: n // 10 * 2 + 5] + [first * 4 + second * 4] + words[n // 10 * 2 + 5 :]))
    plain = lines.near_lines
    monkeypatch.setattr(lines, "near_lines", lambda pairs, *rest: compared.append(pairs.count()) or plain(pairs, *rest))
    assert lines.repeated_lines(documents(spark, texts)).agg({"n_removed": "sum"}).first()[0] == 0
    assert sum(compared) < 10_000


def test_texts_that_lose_no_line_are_not_moved(spark, monkeypatch, capsys):
    plain = lines.written
    monkeypatch.setattr(lines, "written", lambda found, name: found.explain() or plain(found, name))
    left = lines.drop_repeated_lines(documents(spark, ["first text\n\nof two", "second text", "of two\nthird text", None]))
    assert "Exchange" not in capsys.readouterr().out
    left.explain()
    plan = capsys.readouterr().out.splitlines()
    unchanged = [row for row in plan if row.startswith("   :")]
    assert unchanged and not any("Exchange hashpartitioning" in row for row in unchanged)
    assert [r.text for r in left.orderBy("doc_id").collect()] == ["first text\n\nof two", "second text", "third text", None]


def test_too_many_ids_to_broadcast_give_the_same_lines(spark, monkeypatch):
    docs = documents(spark, [None, "", *NEAR, "\n".join(NEAR[::-1]), "of two\n\nof two"])
    want = sorted(lines.drop_repeated_lines(docs).collect())
    monkeypatch.setattr(lines, "BROADCAST_BLOCKS", 0)
    assert sorted(lines.drop_repeated_lines(docs).collect()) == want


def test_lines_are_fetched_by_id_without_moving_them(spark, capsys):
    known = spark.range(0, 300).union(spark.range(1 << 33, (1 << 33) + 300)).withColumn("line", F.col("id").cast("string"))
    wanted = [0, 63, 64, 299, 1 << 33, (1 << 33) + 127]
    lines.work_dir(spark)
    found = lines.with_ids(known, spark.createDataFrame([(i,) for i in [*wanted, 1 << 40, 63]], "id long"))
    assert sorted(r.id for r in found.collect()) == wanted
    found.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
