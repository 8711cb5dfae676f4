"""Corpus operators against brute-force versions over small made-up texts."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickpulse.llm import (
    components,
    decontamination,
    language_id,
    line_dedup,
    near_dedup,
    personal_data,
    quality_rules,
    sharding,
    source_mix,
    substring_dedup,
    token_files,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, shard string, score string"


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, nulls, blanks, repeated rows, odd characters, one long text."""
    rng = random.Random(5)
    texts = [None, "", "   ", "\n", "One", "one", "zwei Wörter", "日本 語", "𝒳 é x"]
    for _ in range(25):
        words = prose(rng, rng.randint(5, 120)).split(" ")
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 4)):
            near = [w if rng.random() > 0.03 else "changed" for w in words]
            texts.append(" ".join(near))
    texts.append("\n".join(prose(rng, 6) for _ in range(2000)))
    out = [(k, t, rng.choice(["en", "fr", None]), rng.choice(["a", "a", "a", "b", None]), "x", "y") for k, t in enumerate(texts)]
    return out + [out[12], (None, "no id", "en", "a", "x", "y"), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_of_a_chain_a_star_and_a_loop(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, 100 + k) for k in range(1, 9)] + [(7, 7), (None, 3)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert dict(map(tuple, found.collect())) == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 109)}


def test_near_duplicates_equal_comparison_of_all_pairs(docs, rows):
    sets, parent = {}, {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            words = WORD.findall((text or "").lower())
            sets[doc_id] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
            parent[doc_id] = doc_id

    def top(k):
        return k if parent[k] == k else top(parent[k])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                parent[high] = low
    found = near_dedup.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), top(r.doc_id))
    left = near_dedup.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {None} | {k for k in parent if top(k) == k}


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 4)
    words = [f"w{k}" for k in range(60)]
    # Each text differs from the one before by one word at the end: a chain in which far ends are unlike.
    texts = [(k, " ".join(words[k : k + 40])) for k in range(20)]
    found = near_dedup.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}


@pytest.mark.parametrize("shards", [1, 7])
def test_shards_differ_by_one_row_and_slots_have_no_gaps(docs, rows, shards):
    found = sharding.assign_shards(docs, shards=shards).collect()
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(found) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_one_more_shard_moves_few_rows(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("").alias("text"))
    before, after = ({r.doc_id: r.shard for r in sharding.assign_shards(docs, shards=n).collect()} for n in (8, 9))
    assert sum(before[k] != after[k] for k in before) < 0.4 * len(before)


def test_mix_reaches_its_targets(docs, rows):
    found = source_mix.mix_sources(docs)
    got = found.collect()
    sizes = {}
    for _, text, _, source, *_ in rows:
        sizes[source] = sizes.get(source, 0) + len(WORD.findall(text or ""))
    targets = {r.source: r.target for r in got}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, target in targets.items():
        own = [r for r in got if r.source == source]
        assert own[0].source_size == sizes[source] and target <= 2 * sizes[source] + 1e-6
        assert abs(sum(r.taken for r in own) - target) <= max(r.size for r in own) / 2
    assert all(r.taken <= 2 * r["size"] and all(0 <= p <= 1 for p in r.positions) for r in got)
    assert source_mix.training_order(docs).count() == sum(len(r.positions) for r in got)


def test_trend_moves_a_source_later():
    inverse = lambda t, trend: t + trend * (t * t - t)
    for trend in (-1.0, -0.5, 0.0, 0.5, 1.0):
        part = np.linspace(0.01, 1, 20)
        rest = 1 - trend
        times = 2 * part / (rest + np.sqrt(rest**2 + 4 * trend * part))
        assert inverse(times, trend) == pytest.approx(part)


def test_personal_data_checks_and_context(spark):
    # Made-up contact data for this test; the card and bank numbers are published examples.
    texts = {
        1: "mail a.b@c.example.org now",
        2: "card 4111 1111 1111 1111, not 4111 1111 1111 1112",
        3: "𝒳 host 10.0.0.255 but 10.0.0.256",
        4: "call +1 (555) 555-0199 or +123",
        5: "account GB82 WEST 1234 5698 7654 32, not GB82 WEST 1234 5698 7654 33",
        6: None,
        7: "9" * 50_000 + "x" * 50_000,
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.personal_data] for r in personal_data.find_personal_data(docs).collect()}
    assert found == {
        1: [("email", 5, 22)],
        2: [("card", 5, 24)],
        3: [("ip", 7, 17)],
        4: [("phone", 5, 22)],
        5: [("iban", 8, 35)],
        6: [],
        7: [],
    }


def test_quality_counts(spark):
    text = "a b c d e x\n\na b c d e y\na b c d e x #|"
    made = spark.createDataFrame([(1, text), (2, None), (3, "a b c d e f g " * 4000)], "doc_id long, text string")
    first, second, third = (r.quality for r in quality_rules.judge_quality(made).orderBy("doc_id").collect())
    assert (first.n_words, first.word_chars, first.n_symbols, first.n_dup_lines, first.n_repeat_words) == (19, 20, 2, 0, 17)
    assert (second.n_words, second.failed) == (0, ["n_words"])
    assert third.n_repeat_words == 28_000


def test_length_alone_never_fails_a_document(spark, tmp_path, monkeypatch):
    # The text stands for its number of words; measuring a real text of this length takes a minute.
    def measured(text):
        n = text.cast("long")
        words = F.struct(n.alias("n_words"), (n * 5).alias("word_chars"), n.alias("n_stop_words"), F.lit(0).cast("long").alias("n_repeat_words"))
        return F.struct(words.alias("words"), F.struct(F.lit(1).alias("n"), F.lit(1).alias("distinct")).alias("lines"), F.lit(0).alias("n_symbols"))

    monkeypatch.setattr(quality_rules, "measures", measured)
    made = spark.createDataFrame([(1, "1000001"), (2, "9"), (3, "10")], "doc_id long, text string")
    made.write.parquet(str(tmp_path / "documents.parquet"))
    found = quality_rules.quality_report(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.base_failed, r.kept) for r in found} == {1: (False, True), 2: (True, False), 3: (False, True)}


def test_language_is_learned_from_labels(spark):
    rng = random.Random(2)
    make = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(30))
    made = [(k, make("abcdefg") if k % 2 else make("nopqrst"), "xx" if k % 2 else "yy") for k in range(80)]
    model = language_id.fit_languages(spark.createDataFrame(made[:60], "doc_id long, text string, lang string"))
    rest = [*made[60:], (98, None, "und"), (99, "12 !", "und"), (100, "abcde " * 60_000, "xx")]
    judged = language_id.with_language(spark.createDataFrame(rest, "doc_id long, text string, lang string"), model).collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in judged)


def test_leaks_are_found_with_changed_words_and_nowhere_else(spark):
    rng = random.Random(3)
    items = [(k, prose(rng, 30)) for k in range(5)]
    words = items[2][1].split(" ")
    words[7] = words[19] = "changed"
    made = [(1, f"{prose(rng, 40)} {' '.join(words).upper()}, {prose(rng, 9)}"), (2, prose(rng, 500)), (3, None), (4, ""), (5, items[0][1][:30])]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    bench = spark.createDataFrame([*items, (9, None), (None, "")], "item_id long, text string")
    found = decontamination.with_leaks(docs, bench).select("doc_id", F.inline("leaks")).collect()
    assert [tuple(r) for r in found] == [(1, 2, 40, 30, 28)]
    assert sorted(r.doc_id for r in decontamination.drop_leaks(docs, bench).collect()) == [2, 3, 4, 5]


def test_repeated_passages_are_found_behind_insertions(spark):
    rng = random.Random(4)
    passage = prose(rng, 60)
    made = [(1, f"{prose(rng, 50)} {passage}"), (2, f"é {prose(rng, 33)} {passage} {prose(rng, 20)}"), (3, prose(rng, 300)), (4, None), (5, "")]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    (found,) = substring_dedup.repeated_passages(docs).collect()
    cut = "".join(made[1][1].encode()[p.start : p.end].decode() for p in found.passages)
    assert (found.doc_id, found.first_in) == (2, [1]) and cut in passage and len(cut) > 0.5 * len(passage)
    left = {r.doc_id: r.text for r in substring_dedup.remove_repeats(docs).collect()}
    assert left == dict(made) | {2: made[1][1].replace(cut, "")}


def test_lines_seen_before_go(spark):
    made = [(1, "a\nb\nc\nd"), (2, "x\nb\nc \nd\ny"), (3, "b\nc"), (4, "b\nc"), (5, None), (6, "\n\n\n\n"), (None, "a\nb\nc")]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    left = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert left == {k: (t, 0) for k, t in made} | {2: ("x\ny", 3), 4: ("", 2)}


def test_token_files_round_trip(spark, docs, rows, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    token_files.write_token_files(docs, str(tmp_path / "files"), file)
    read = token_files.read_token_files(spark, str(tmp_path / "files")).orderBy("start").collect()
    at, order = 0, [r.doc_id for r in read]
    assert order == sorted(order, key=lambda k: (k is not None, k or 0)) and len(order) == len(rows)
    texts = {k: t for k, t, *_ in rows}
    for r in read:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == at
        if r.doc_id is not None:
            assert ids == [*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 0]
        at += len(ids)
    one = token_files.read_token_files(spark, str(tmp_path / "files"), [11]).collect()
    assert [(r.start, zlib.crc32(r.ids)) for r in one] == [(r.start, zlib.crc32(r.ids)) for r in read if r.doc_id == 11]


def test_empty_tables(spark, empty, tmp_path):
    assert near_dedup.near_duplicates(empty).count() == 0
    assert sharding.assign_shards(empty).count() == 0
    assert source_mix.mix_sources(empty).count() == 0
    assert personal_data.find_personal_data(empty).count() == 0
    assert quality_rules.judge_quality(empty).count() == 0
    assert decontamination.with_leaks(empty, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert substring_dedup.remove_repeats(empty).count() == 0
    assert line_dedup.remove_repeated_lines(empty).count() == 0
    token_files.write_token_files(empty, str(tmp_path / "none"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
    assert language_id.with_language(empty, language_id.fit_languages(empty)).count() == 0
