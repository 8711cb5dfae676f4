"""Personal data in texts: patterns propose spans, checks confirm them, context scores them.

Everything is built-in Spark expressions.  A text is split at a pattern's matches;
the lengths of the pieces and matches give the positions, and the pieces' ends give
the words around each match.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.tables import read_documents

CONTEXT_CHARS = 40
LEAST_SCORE = 0.6
SUM_BLOCK = 256


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _digit_count(least: int, most: int):
    return lambda hit: F.length(_digits(hit)).between(least, most)


def luhn_valid(digits: Column) -> Column:
    """Luhn check: every second digit from the right counts double, its digits summed."""
    n = F.length(digits)
    plain = F.transform(F.sequence(F.lit(1), n), lambda i: F.substring(digits, i, F.lit(1)).cast("int"))
    doubled = lambda d: 2 * d - F.when(d > 4, 9).otherwise(0)
    total = F.aggregate(
        F.transform(plain, lambda d, i: F.when((n - i) % 2 == 0, doubled(d)).otherwise(d)), F.lit(0), lambda a, d: a + d
    )
    return total % 10 == 0


def _card(hit: Column) -> Column:
    return F.when(_digit_count(13, 19)(hit), luhn_valid(_digits(hit))).otherwise(False)


def _ip(hit: Column) -> Column:
    return hit.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(?:\.|$)){4}$")


def _iban(hit: Column) -> Column:
    """Mod-97 check: first four characters moved to the end, letters as 10 to 35, remainder 1."""
    code = F.regexp_replace(hit, " ", "")
    turned = F.concat(F.substring(code, 5, 34), F.substring(code, 1, 4))
    values = F.transform(
        F.sequence(F.lit(1), F.length(turned)),
        lambda i: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), F.substring(turned, i, F.lit(1))) - 1,
    )
    rest = F.aggregate(values, F.lit(0), lambda a, v: (a * F.when(v > 9, 100).otherwise(10) + v) % 97)
    return F.length(code).between(15, 34) & (rest == 1)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``score`` is what a confirmed match scores by itself, between 0 and 1.  Words of
    ``context`` nearby raise it by 0.3, words of ``against`` lower it by 0.3.  Spans
    of a ``sure`` kind are kept at any score.
    """

    name: str
    pattern: str
    confirmed: object
    score: float
    context: str
    against: str = r"version|release|order|invoice|isbn|sku"
    sure: bool = True


# Possessive repeats, and look-behinds that start a match only where a run of its
# characters starts, find the same matches as the plain patterns in linear time.
KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda hit: F.lit(True),
        0.9,
        r"mail|contact|write|address",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _ip, 0.7, r"\bip\b|host|server|address|login"),
    Kind(
        "card",
        r"(?<![0-9])(?<![0-9][ -])(?=(?:[0-9][ -]?){13})[0-9]++(?:[ -][0-9]++)*+",
        _card,
        0.8,
        r"card|visa|master|credit|debit|payment",
    ),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", _digit_count(9, 15), 0.7, r"phone|call|tel|mobile|fax"),
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        _iban,
        0.9,
        r"iban|account|bank|transfer",
        sure=False,
    ),
    Kind(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda hit: ~hit.rlike("^(?:000|666|9)|-00-|-0000$"),
        0.4,
        r"\bssn\b|social security",
        sure=False,
    ),
)


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running_sums(values: Column) -> Column:
    """Sums of the first 1, 2, ... n integers of an array.

    Spark copies an array to add to it, so sums are made in blocks: first of whole
    blocks, then within each.
    """

    def sums(parts: Column, start: Column) -> Column:
        return F.aggregate(parts, F.array(start), lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n)))

    def joined(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda a, n: a + n))
        within = lambda starts: F.transform(blocks, lambda block, k: F.slice(sums(block, starts[k]), 2, SUM_BLOCK))
        return F.flatten(_bound(sums(totals, F.lit(0)), within))

    firsts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(SUM_BLOCK))
    return _bound(F.transform(firsts, lambda k: F.slice(values, k, F.lit(SUM_BLOCK))), joined)


def spans_of(text: Column, kind: Kind) -> Column:
    """Array of (kind, start, end, score) of the kind's confirmed spans, by start; end is exclusive."""
    span = "array<struct<kind: string, start: int, end: int, score: double>>"

    def located(hits: Column) -> Column:
        return _bound(F.split(text, kind.pattern, -1), lambda gaps: placed(hits, gaps))

    def placed(hits: Column, gaps: Column) -> Column:
        lengths = F.zip_with(hits, F.slice(gaps, 1, F.size(hits)), lambda hit, gap: F.length(hit) + F.length(gap))
        return _bound(_bound(lengths, running_sums), lambda ends: F.transform(hits, lambda hit, i: scored(hit, i, ends, gaps)))

    def scored(hit: Column, i: Column, ends: Column, gaps: Column) -> Column:
        near = F.lower(F.concat_ws(" ", F.right(gaps[i], F.lit(CONTEXT_CHARS)), F.left(gaps[i + 1], F.lit(CONTEXT_CHARS))))
        score = (
            F.lit(kind.score)
            + F.when(near.rlike(kind.context), 0.3).otherwise(0.0)
            - F.when(near.rlike(kind.against), 0.3).otherwise(0.0)
        )
        score = F.round(F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)), 2)
        keep = kind.confirmed(hit) & (F.lit(kind.sure) | (score >= LEAST_SCORE))
        end = ends[i]
        return F.when(
            keep,
            F.struct(F.lit(kind.name).alias("kind"), (end - F.length(hit)).alias("start"), end.alias("end"), score.alias("score")),
        )

    hits = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    found = _bound(hits, lambda h: F.when(F.size(h) > 0, F.filter(located(h), lambda s: s.isNotNull())))
    return F.coalesce(found.cast(span), F.array().cast(span))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``personal_data``, an array of (kind, start, end, score) by order of KINDS, then start.

    Positions count code points from 0.  The whole text is searched; a null or empty
    text has no spans.  Each row is judged by itself, so repeated rows get equal
    results.  A column of ``docs`` named personal_data is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.withColumn("personal_data", F.concat(*[spans_of(text, kind) for kind in KINDS]))


def _listed(spans: Column) -> Column:
    span = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, span), ",")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: counts of emails, IP addresses, cards and phones, and all spans as text."""
    found = find_personal_data(read_documents(spark, data_dir).select("doc_id", "text")).select("doc_id", "personal_data")
    spans, sure = F.col("personal_data"), [kind.name for kind in KINDS if kind.sure]
    return found.select(
        "doc_id",
        *[F.size(F.filter(spans, lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}") for name in sure],
        F.sha2(_listed(F.filter(spans, lambda s: s["kind"].isin(sure))), 256).alias("base_sha256"),
        _listed(spans).alias("spans"),
        F.array_min(F.transform(spans, lambda s: s["score"])).alias("least_score"),
    )
