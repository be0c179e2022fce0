"""Personal data in texts: fixed patterns, and looser finds judged by weak supervision.

Spans that the fixed patterns find always count.  Looser candidates, such as
telephone numbers without a country code, are first voted on by three labelers:
their shape, a list of known codes and names, and the words before them.  How
far each labeler can be trusted is estimated by expectation-maximisation from
how the labelers agree, without labelled data.  The resulting probabilities
train a naive Bayes classifier on each candidate's features, which decides.

Everything that touches texts is a built-in SQL function.  Only counts per
combination of votes or features, whose number is fixed, reach the session.
"""

from __future__ import annotations

from itertools import product
from math import log, prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce.llm.rows import let
from workforce.llm.stored import stored

KINDS = ("email", "ip", "card", "phone")
# Possessive repeats and the look-behinds leave the matches as they are, but keep long runs from being read again and again.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
CANDIDATES = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[\[(](?:at|AT)[\])] ?[A-Za-z0-9-]++(?: ?(?:\.|[\[(](?:dot|DOT)[\])]) ?[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9A-Za-z+.,:/-])\(?[0-9]{2,5}\)?[ ./-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9A-Za-z]|[.,:/-][0-9])",
}
STRICT = {"email": r"^[^ ]+ ?[\[(](?i:at)[\])] ?[^ ]+ ?[\[(](?i:dot)[\])] ?[A-Za-z]{2,}$", "phone": r"^(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}$"}
# Endings of common mail domains, and leading digits of toll-free and capital-city numbers.
KNOWN = {"email": r"(?i)(?:com|org|net|edu|gov|de|fr|es|uk)$", "phone": r"^\(?(?:800|888|877|866|212|202|415|0?20|0?30|01|91)\)?[ ./-]"}
CUES = {"email": r"(?i)(?:e-?mail|contact|write|reach|courriel|correo)[^\n]{0,12}$", "phone": r"(?i)(?:tel|phone|call|mobile|cell|fax|whatsapp|telefon|appelez|llame)[^\n]{0,12}$"}
BEFORE = 24
SPANS = "array<struct<start:int,end:int,text:string>>"
LABELERS = ("shape", "listed", "cue")
FEATURES = {"shape": 2, "listed": 2, "cue": 2, "separator": 4, "size": 4}


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of e-mail addresses, IP addresses, payment cards and telephone numbers in every text.

    Returns the id; base_spans, the matches of the fixed patterns that also pass
    their checks (address parts up to 255, 13 to 19 card digits with a valid
    check digit, 9 to 15 telephone digits); and spans, those and the accepted
    candidates.  A span is (kind, start, end) in code points, end exclusive,
    ordered by kind as in KINDS, then start.  Null and empty texts have none.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    found = docs.select(F.col(id_column).alias("id"), text.alias("text"))
    base = {"email": F.col("text").contains("@"), "phone": F.col("text").contains("+"), "ip": _digits(), "card": _digits()}
    found = found.select("id", *(F.when(base[k], _valid(k, _matches(F.col("text"), PATTERNS[k]))).otherwise(_none()).alias(k) for k in KINDS),
                         *(F.when(_digits() if k == "phone" else F.lower("text").rlike(r"[\[(]at[\])]"), _candidates(k)).otherwise(F.array().cast(_candidate_type()))
                           .alias(f"more_{k}") for k in CANDIDATES))
    found = stored(found, "personal-data")
    accepted = {k: _accepted(k, _train(found, k)) for k in CANDIDATES}
    apart = lambda x: ~F.exists(F.concat(*KINDS), lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"]))
    both = lambda ok: lambda x: ok(x) & apart(x)
    more = {k: F.transform(F.filter(f"more_{k}", both(ok)), _place) for k, ok in accepted.items()}
    named = lambda k, spans: F.transform(spans, lambda x: F.struct(F.lit(k).alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    own = {k: F.transform(k, _place) for k in KINDS}
    return found.select(
        F.col("id").alias(id_column), F.concat(*(named(k, own[k]) for k in KINDS)).alias("base_spans"),
        F.concat(*(named(k, F.sort_array(F.concat(own[k], more[k])) if k in more else own[k]) for k in KINDS)).alias("spans"))


def span_list(spans: str | Column) -> Column:
    """kind:start:end of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def _place(x: Column) -> Column:
    return F.struct(x["start"].alias("start"), x["end"].alias("end"))


def _none() -> Column:
    return F.array().cast(SPANS)


def _digits() -> Column:
    return F.col("text").rlike("[0-9]")


def _matches(text: Column, pattern: str) -> Column:
    """All matches with their places, from the matches and the texts between them."""
    def place(between: Column) -> Column:
        step = lambda s, x: let(s["end"] + F.char_length(x["gap"]), lambda start: F.struct(
            (start + F.char_length(x["text"])).alias("end"),
            F.array_append(s["spans"], F.struct(start.alias("start"), (start + F.char_length(x["text"])).alias("end"), x["text"].alias("text"))).cast(SPANS).alias("spans")))
        pairs = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("text"), between.alias("gap"))
        return F.aggregate(F.filter(pairs, lambda x: x["text"].isNotNull()), F.struct(F.lit(0).alias("end"), _none().alias("spans")),
                           step, lambda s: s["spans"])
    return let(F.split(text, pattern, -1), place)


def _valid(kind: str, spans: Column) -> Column:
    digits = lambda x: F.regexp_replace(x["text"], "[^0-9]", "")
    passes = {
        "email": lambda x: F.lit(True),
        "ip": lambda x: F.forall(F.split(x["text"], r"\."), lambda part: part.rlike("^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$")),
        "card": lambda x: F.char_length(digits(x)).between(13, 19) & F.call_function("luhn_check", digits(x)),
        "phone": lambda x: F.char_length(digits(x)).between(9, 15),
    }
    return F.filter(spans, passes[kind])


def _candidate_type() -> str:
    return f"array<struct<start:int,end:int,{','.join(f'{f}:int' for f in FEATURES)}>>"


def _candidates(kind: str) -> Column:
    """Candidates with their labelers' votes and further features."""
    def describe(x: Column) -> Column:
        before = F.substring(F.col("text"), F.greatest(x["start"] - BEFORE, F.lit(0)) + 1, F.least(x["start"], F.lit(BEFORE)))
        votes = (x["text"].rlike(STRICT[kind]), x["text"].rlike(KNOWN[kind]), before.rlike(CUES[kind]))
        separator = F.when(x["text"].contains("("), 0).when(x["text"].contains("-"), 1).when(x["text"].contains("."), 2).otherwise(3)
        size = F.least(F.floor(F.char_length(x["text"]) / 5), F.lit(3))
        return F.struct(x["start"], x["end"], *(v.cast("int").alias(n) for n, v in zip(FEATURES, (*votes, separator, size))))
    return F.transform(_matches(F.col("text"), CANDIDATES[kind]), describe).cast(_candidate_type())


def _train(found: DataFrame, kind: str) -> dict[str, list[float]]:
    """The classifier's log odds per feature value, learned from all candidates of a kind."""
    counts = {tuple(r[f] for f in FEATURES): r["count"] for r in
              found.select(F.inline(f"more_{kind}")).groupBy(*FEATURES).count().collect()}
    share, trust = reliabilities({votes: sum(n for c, n in counts.items() if c[:3] == votes) for votes in product((0, 1), repeat=3)})
    weight = {c: posterior(c[:3], share, trust) for c in counts}
    yes, no = sum(n * weight[c] for c, n in counts.items()), sum(n * (1 - weight[c]) for c, n in counts.items())
    odds = {"prior": [log((yes + 1) / (no + 1))]}
    for i, (name, values) in enumerate(FEATURES.items()):
        mass = lambda v, part: sum(n * part(weight[c]) for c, n in counts.items() if c[i] == v) + 1
        odds[name] = [log(mass(v, lambda w: w) / (yes + values)) - log(mass(v, lambda w: 1 - w) / (no + values)) for v in range(values)]
    return odds


def reliabilities(counts: dict[tuple[int, ...], int], rounds: int = 100) -> tuple[float, list[tuple[float, float]]]:
    """Share of true candidates and, per labeler, how often it fires on true and on false ones."""
    share, trust = 0.5, [(0.7, 0.2)] * len(next(iter(counts)))
    total = sum(counts.values())
    for _ in range(rounds if total else 0):
        weight = {votes: posterior(votes, share, trust) for votes in counts}
        yes = sum(n * weight[v] for v, n in counts.items())
        share = (yes + 1) / (total + 2)
        trust = [(sum(n * weight[v] for v, n in counts.items() if v[i]) + 1, sum(n * (1 - weight[v]) for v, n in counts.items() if v[i]) + 1)
                 for i in range(len(trust))]
        trust = [(min(a / (yes + 2), 0.99), min(b / (total - yes + 2), 0.99)) for a, b in trust]
    return share, trust


def posterior(votes: tuple[int, ...], share: float, trust: list[tuple[float, float]]) -> float:
    yes = share * prod(t if v else 1 - t for v, (t, _) in zip(votes, trust))
    no = (1 - share) * prod(f if v else 1 - f for v, (_, f) in zip(votes, trust))
    return yes / (yes + no)


def _accepted(kind: str, odds: dict[str, list[float]]):
    def score(x: Column) -> Column:
        parts = [F.get(F.array(*map(F.lit, odds[f])), x[f]) for f in FEATURES]
        return sum(parts, F.lit(odds["prior"][0])) > 0
    return score
