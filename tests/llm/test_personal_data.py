"""Spans of personal data against a plain search, in texts made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from clickpulse.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    found = []
    for kind, pattern in PATTERNS.items():
        for hit in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", hit[0])
            good = {
                "email": True,
                "ip": kind == "ip" and all(int(part) <= 255 for part in hit[0].split(".")),
                "card": 13 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                found.append((kind, hit.start(), hit.end()))
    return found


def test_report_equals_a_plain_search(spark, tmp_path):
    rng = random.Random(12)
    # Made-up contact data and published example card numbers.
    parts = ["a.b@c.example.org", "x@y", "10.0.0.255", "1.2.3.4.5.6.7.8", "999.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+1 (555) 555-0199", "+12", "5500000000000004", "𝒳é", "@", "+", ".", "-", " ", "7", "\n", "mail", "00", "5 5"]
    texts = [None, "", *["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(600)]]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    made.write.parquet(str(tmp_path / "documents.parquet"))
    for r in personal_data.personal_data_report(spark, str(tmp_path)).collect():
        spans = plain_spans(texts[r.doc_id] or "")
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = tuple(sum(s[0] == kind for s in spans) for kind in PATTERNS)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == counts, texts[r.doc_id]
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), texts[r.doc_id]


def test_running_sums_over_several_blocks(spark):
    sizes = spark.range(1).select(F.explode(F.array(*map(F.lit, (0, 1, 255, 256, 257, 3000)))).alias("n"))
    values = F.when(F.col("n") > 0, F.transform(F.sequence(F.lit(1), F.col("n")), lambda k: k % 7)).otherwise(F.array().cast("array<int>"))
    for r in sizes.select("n", personal_data.running_sums(values).alias("sums")).collect():
        assert r.sums == [sum(k % 7 for k in range(1, n + 1)) for n in range(1, r.n + 1)]


def test_a_text_of_very_many_matches(spark):
    docs = spark.range(1).select(F.lit(1).alias("doc_id"), F.repeat(F.lit("a@b.example "), 40_000).alias("text"))
    found = personal_data.find_personal_data(docs).select(F.size("personal_data"), F.element_at("personal_data", -1)["end"]).first()
    assert tuple(found) == (40_000, 12 * 40_000 - 1)
