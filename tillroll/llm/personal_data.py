"""Personal data in texts: strict patterns, plus looser finds that a weakly supervised classifier accepts.

Strict patterns for e-mail addresses, IPv4 addresses, payment cards and phone
numbers always count.  Looser patterns propose further spans, such as a phone
number without its country code.  Labelers vote on every span: its form, a
gazetteer of names and number ranges, and the words before it.  Expectation
maximisation over the counts of equal votes estimates how reliable each
labeler is, and the resulting probabilities train a naive Bayes classifier on
span features, which decides on the proposed spans.

Everything on the table is built-in column functions; the driver sees only
counts of vote and feature combinations, whose number is fixed by the labelers.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillroll.llm.components import saved

KINDS = ("email", "ip", "card", "phone")

# The strict forms.  Possessive quantifiers and look-behinds change no match;
# they keep long runs of letters or digits from being scanned again and again.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Forms that are often, not always, personal data.
LOOSE = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+ ?[(\[] ?at ?[)\]] ?[a-z0-9-]{1,63}+(?: ?(?:\.|[(\[] ?dot ?[)\]]) ?[a-z0-9-]{1,63}+)++",
    "phone": r"(?<![0-9+.-])(?:\+?[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
}
OCTETS = r"^0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])){3}$"

#: Top-level domains that addresses of people commonly end in.
TOP_LEVEL_DOMAINS = "com org net edu gov io info biz de fr es it nl uk eu ch at be pl se us ca au jp br in".split()
#: Words before a span that speak for each kind, and those that speak against all.
CONTEXT_FOR = {
    "email": "mail|contact|write|correo|courriel|reach",
    "ip": r"\bip\b|address|host|server|client|login",
    "card": "card|visa|master|credit|karte|tarjeta|carte|pay",
    "phone": r"phone|tel\b|tel\.|call|mobile|cell|fax|handy|anruf|llam|appel",
}
CONTEXT_AGAINST = r"version|release|\bv\.?$|isbn|issn|order|invoice|serial|part no|model|section|page"
CONTEXT_CHARACTERS = 40
#: Numbers summed up at once in a list.
RUN = 256


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the check digit of a card number of 12 to 19 digits is right."""
    digits = F.split(F.reverse(_digits(value)), "")
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2))
    total = F.aggregate(doubled, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d))
    return F.when(F.length(_digits(value)).between(12, 19), total % 10 == 0).otherwise(False)


VALID = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(OCTETS),
    "card": _luhn,
    "phone": lambda value: F.length(_digits(value)).between(9, 15),
}


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def sums_before(numbers: Column) -> Column:
    """For every number of a list, the sum of those before it.

    Lists that grow by one element are copied each time, so sums are made in
    runs of ``RUN`` numbers and then raised by the sum of all earlier runs.
    """

    def summed(numbers: Column) -> Column:
        none = F.struct(F.lit(0).alias("total"), F.array().cast("array<int>").alias("before"))
        return F.aggregate(
            numbers,
            none,
            lambda seen, n: F.struct((seen["total"] + n).alias("total"), F.array_append(seen["before"], seen["total"]).alias("before")),
        )

    places = F.sequence(F.lit(0), F.greatest(F.size(numbers) - 1, F.lit(0)), F.lit(RUN))
    runs = F.transform(places, lambda at: summed(F.slice(numbers, at + 1, RUN)))

    def raised(runs: Column) -> Column:
        earlier = summed(F.transform(runs, lambda run: run["total"]))["before"]
        return F.flatten(F.zip_with(runs, earlier, lambda run, sum: F.transform(run["before"], lambda x: x + sum)))

    return _once(runs, raised)


def _spans(text: Column, kind: str, pattern: str) -> Column:
    """``start, kind_no, end, kind, value, before`` of every match; positions are code points, ends exclusive.

    A match begins after all texts between matches and all matches before it.
    ``before`` holds the last ``CONTEXT_CHARACTERS`` before it, put together
    from the latest parts, as each match has five characters or more.
    """
    parts = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), 0).alias("value"))
    short = F.transform(
        F.filter(parts, lambda part: part["value"].isNotNull()),
        lambda part: F.struct(
            F.length(part["gap"]).alias("gap"),
            F.right(part["gap"], F.lit(CONTEXT_CHARACTERS)).alias("tail"),
            part["value"].alias("value"),
            F.length(part["value"]).alias("length"),
        ),
    )
    latest = CONTEXT_CHARACTERS // 5

    def placed(parts: Column) -> Column:
        sums = sums_before(F.transform(parts, lambda part: part["gap"] + part["length"]))
        texts = F.transform(parts, lambda part: F.concat(part["tail"], part["value"]))
        return _once(F.struct(parts.alias("parts"), sums.alias("sums"), texts.alias("texts")), found)

    def found(all: Column) -> Column:
        def span(part: Column, i: Column) -> Column:
            start = F.get(all["sums"], i) + part["gap"]
            earlier = F.slice(all["texts"], F.greatest(i - latest, F.lit(0)) + 1, F.least(i, F.lit(latest)))
            return F.struct(
                start.alias("start"),
                F.lit(KINDS.index(kind)).alias("kind_no"),
                (start + part["length"]).alias("end"),
                F.lit(kind).alias("kind"),
                part["value"].alias("value"),
                F.right(F.concat(F.array_join(earlier, ""), part["tail"]), F.lit(CONTEXT_CHARACTERS)).alias("before"),
            )

        return F.transform(all["parts"], span)

    return F.when(text.rlike(pattern), _once(short, placed)).otherwise(F.array().cast(SPANS))


SPANS = "array<struct<start:int,kind_no:int,end:int,kind:string,value:string,before:string>>"


def _votes(span: Column, strict: bool) -> Column:
    """The span's features as ``name=value`` texts; the first three are votes: +, - or 0 for no opinion."""
    before = F.lower(span["before"])
    value = F.lower(span["value"])
    digits = _digits(value)

    def by_kind(cases: dict[str, Column], other: Column) -> Column:
        out = other
        for kind, case in cases.items():
            out = F.when(span["kind"] == kind, case).otherwise(out)
        return out

    none = F.lit("0")
    form = F.lit("+") if strict else F.when(digits.rlike(r"^(.)\1*$"), "-").otherwise(none)
    gazetteer = by_kind(
        {
            "email": F.when(F.regexp_extract(value, "([a-z]+)$", 1).isin(TOP_LEVEL_DOMAINS), "+").otherwise("-"),
            "ip": F.when(value.rlike(r"^(?:0|127|255)\."), "-").otherwise("+"),
            "card": F.when(digits.rlike("^(?:4|5[1-5]|3[47]|6011|65|2[2-7])"), "+").otherwise("-"),
            "phone": F.when(F.substring(digits, -10, 10).rlike("^[2-9][0-9]{2}[2-9]"), "+").otherwise("-"),
        },
        none,
    )
    context = F.when(before.rlike(CONTEXT_AGAINST), "-")
    for kind, words in CONTEXT_FOR.items():
        context = context.when((span["kind"] == kind) & before.rlike(words), "+")
    features = {
        "form": form,
        "gazetteer": gazetteer,
        "context": context.otherwise(none),
        "digits": F.least(F.length(digits), F.lit(20)).cast("string"),
        "marks": F.length(F.regexp_replace(value, "[^(+]", "")).cast("string"),
    }
    return F.array(*[F.concat(span["kind"], F.lit(f" {name}="), value) for name, value in features.items()])


def found_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, base, proposed``: the strict and the looser spans of every row, with the features of each."""
    text = F.col("text")

    def described(spans: Column, strict: bool) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), s["kind_no"].alias("kind_no"), s["end"].alias("end"), s["kind"].alias("kind"), _votes(s, strict).alias("features")
        ))

    strict = F.concat(*[F.filter(_spans(text, k, STRICT[k]), lambda s: VALID[k](s["value"])) for k in KINDS])
    loose = F.concat(*[_spans(text, kind, pattern) for kind, pattern in LOOSE.items()])
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    found = rows.withColumn("base", strict).withColumn("loose", loose)
    apart = F.filter("loose", lambda x: ~F.exists("base", lambda s: (s["start"] < x["end"]) & (x["start"] < s["end"])))
    return found.select(
        "doc_id", described(F.col("base"), True).alias("base"), described(apart, False).alias("proposed")
    )


@dataclass(frozen=True)
class SpanModel:
    """Log-odds that a span is personal data: a share for its kind and one for each feature."""

    prior: float
    weights: dict[str, float]

    def accepts(self, features: Column) -> Column:
        if not self.weights:
            return F.lit(False)
        weights = F.create_map(*[F.lit(x) for pair in self.weights.items() for x in pair])
        odds = F.aggregate(features, F.lit(self.prior), lambda sum, f: sum + F.coalesce(weights[f], F.lit(0.0)))
        return odds > 0


def reliabilities(patterns: list[Row], rounds: int = 50) -> dict[tuple[str, ...], float]:
    """The probability that a span is personal data, for each combination of votes.

    ``patterns`` holds ``features`` and the number ``spans`` with them.  Votes
    are taken as independent given the truth; expectation maximisation starts
    from the majority of votes.
    """
    votes: dict[tuple[str, ...], int] = defaultdict(int)
    for row in patterns:
        votes[tuple(row.features[:3])] += row.spans
    belief = {v: 1 / (1 + math.exp(-sum({"+": 1, "-": -1}.get(x[-1], -0.25) for x in v))) for v in votes}
    for _ in range(rounds):
        sums: dict[tuple[str, bool], float] = defaultdict(lambda: 0.5)
        totals: dict[tuple[str, bool], float] = defaultdict(lambda: 1.5)
        for v, n in votes.items():
            for true, share in ((True, belief[v]), (False, 1 - belief[v])):
                for vote in v:
                    sums[vote, true] += n * share
                    totals[vote[:-1], true] += n * share
        true_share = sum(n * belief[v] for v, n in votes.items()) + 1
        false_share = sum(n * (1 - belief[v]) for v, n in votes.items()) + 1
        for v in votes:
            odds = math.log(true_share / false_share)
            odds += sum(math.log(sums[x, True] / totals[x[:-1], True] * totals[x[:-1], False] / sums[x, False]) for x in v)
            belief[v] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return belief


def fit_spans(patterns: list[Row]) -> SpanModel:
    """The classifier trained on spans weighted by their estimated truth."""
    belief = reliabilities(patterns)
    sums: dict[bool, dict[str, float]] = {True: defaultdict(float), False: defaultdict(float)}
    totals = {True: 1.0, False: 1.0}
    for row in patterns:
        true = belief[tuple(row.features[:3])]
        for side, share in ((True, true), (False, 1 - true)):
            totals[side] += row.spans * share
            for feature in row.features:
                sums[side][feature] += row.spans * share
    weights = {
        f: math.log((sums[True][f] + 1) / (totals[True] + 2)) - math.log((sums[False][f] + 1) / (totals[False] + 2))
        for f in {*sums[True], *sums[False]}
    }
    return SpanModel(math.log(totals[True] / totals[False]), weights)


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, base, spans`` for every row of ``docs``, each an ordered list of ``start, kind_no, end, kind``.

    ``base`` holds the strict finds, ``spans`` those and the accepted others.
    Null and empty texts have none; long texts are searched whole; repeated
    rows are searched each time; further columns of ``docs`` are not read.
    """
    found = saved(found_spans(docs))
    patterns = (
        found.select(F.explode(F.concat("base", "proposed")).alias("span"))
        .groupBy(F.col("span.features").alias("features"))
        .agg(F.count("*").alias("spans"))
        .collect()
    )
    model = fit_spans(patterns)
    accepted = F.filter("proposed", lambda s: model.accepts(s["features"]))

    def plain(spans: Column) -> Column:
        return F.array_sort(F.transform(spans, lambda s: s.dropFields("features")))

    return found.select("doc_id", plain(F.col("base")).alias("base"), plain(F.concat("base", accepted)).alias("spans"))
