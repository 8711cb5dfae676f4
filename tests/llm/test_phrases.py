"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from clickpulse.llm.phrases import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n long, score string"


def expected(rows, least, top, covered=80):
    counts, totals = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    long = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    found = {}
    for (lang, *words), a in long.items():
        inside = (
            b for (other, *more), b in long.items()
            if other == lang and len(more) > len(words)
            and any(more[i : i + len(words)] == words for i in range(len(more) - len(words) + 1))
        )
        if any(100 * b >= covered * a for b in inside):
            continue
        cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
        score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return [
        (lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
        for lang in found
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found[lang])[:top], 1)
    ]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts over a small vocabulary, with odd gaps, marks, repeated rows and missing values."""
    rng = random.Random(3)
    vocabulary = ["the", "The", "of", "new", "york", "york", "city", "é", "a b", "x\x1cy", "日本", "t1", "t2", "t3"]
    gaps = [" ", " ", " ", " ", "  ", "\t", "\n", ". ", ", ", ",", " \r\n", "!?", ";\x0b"]
    rows = [(0, None, "en", "p", 1, "s"), (1, "", "en", "p", 1, "s"), (2, " \n\t .", None, "p", 1, "s"), (None, "new york city", None, None, None, None)]
    for k in range(300):
        text = "".join(rng.choice(vocabulary) + rng.choice(gaps) for _ in range(rng.randint(1, 40)))
        rows.append((k, text, rng.choice(["en", "en", "fr", None]), "p", 1, "s"))
    return rows + [rows[10]] * 40 + [(999, "new york city " * 12_000, "fr", "p", 1, "s")]


@pytest.mark.parametrize(("least", "top", "share"), [(5, 2000, 0.1), (30, 7, 0.5), (12, 2000, 0.0)])
def test_collocations_equal_a_plain_count(spark, rows, least, top, share):
    found = collocations(spark.createDataFrame(rows, SCHEMA).repartition(5), least=least, top=top, sample_share=share)
    assert sorted(map(tuple, found.collect())) == sorted(expected(rows, least, top))


def test_an_empty_table_has_no_collocations(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
