"""Find personal data by aggregating weak labelers.

Patterns propose spans: e-mail and IP addresses, card and phone numbers. A
span with a valid format always counts. Wider patterns propose more: numbers
with a flawed format, national phone numbers and secrets such as access
tokens. On these three labelers vote: the format, a gazetteer of words that
announce such data, and the surrounding characters. Expectation-maximisation
estimates how reliable each labeler is, and the resulting classifier decides
which of these spans are added.
"""

from __future__ import annotations

from collections.abc import Callable
from math import exp, log

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from repolens.session import store

# Each pattern starts only where a run of its characters starts, or where the
# last match ended, so a long run is read once. Possessive repeats keep the
# regex engine from recursing over long matches.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Wider candidates, which only count if the labelers say so: phone numbers
# without a country code, and long runs of letters and digits. Neither starts
# inside a longer number or word.
WIDER = {
    "phone": r"(?<![0-9A-Za-z+(./-]|[0-9)][\x20-])\(?0?[0-9]{2,5}\)?[\x20/-][0-9](?:[\x20-]?[0-9]){4,9}+(?![0-9A-Za-z])",
    "secret": r"(?<![A-Za-z0-9_+/=-])[A-Za-z0-9_+/=-]{20,}+",
}

# Words that announce a value of each kind, in the corpus languages.
GAZETTEER = {
    "email": "e-?mail|mail|contact|kontakt|correo|courriel",
    "ip": "ip|address|adresse|host|server|client|login",
    "card": "card|visa|mastercard|amex|credit|debit|karte|kreditkarte|carte|tarjeta",
    "phone": "phone|tel|telephone|mobile|cell|call|fax|telefon|handy|téléphone|teléfono|móvil",
    "secret": "token|secret|key|password|passwd|passwort|kennwort|contraseña|clave|mot de passe|jeton",
}
BLOCK = 256


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _total(sizes: Column) -> Column:
    return F.aggregate(sizes, F.lit(0), lambda a, b: a + b)


def _block_totals(sizes: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.floor(F.size(sizes) / BLOCK).cast("int")),
                       lambda b: _total(F.slice(sizes, b * BLOCK + 1, F.lit(BLOCK))))


def _before(at: Column, sizes: Column, blocks: Column) -> Column:
    """Sum of the entries before an index. Using block totals, a text with
    very many matches does not cost the square of their number."""
    return _total(F.slice(blocks, F.lit(1), F.floor(at / BLOCK).cast("int"))) + \
        _total(F.slice(sizes, at - at % BLOCK + 1, at % BLOCK))


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: p.cast("double") <= 255)
    if kind == "card":
        return F.char_length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.char_length(digits).between(9, 15)
    if kind == "secret":
        return value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    return F.lit(True)


def _near(kind: str, value: Column) -> Column:
    """A flawed value that could still be of its kind."""
    digits = F.char_length(F.regexp_replace(value, "[^0-9]", ""))
    return {"card": digits.between(12, 20), "phone": digits.between(7, 17)}.get(kind, F.lit(True))


def matches(text: Column, kind: str, wider: bool = False) -> Column:
    """Matches of a kind's pattern, left to right, as structs ``(kind, first,
    length, wider, valid, near, cue, apart)``: a place in code points, whether
    the ``wider`` pattern proposed it, and the votes. Matches that are neither
    valid nor near are left out."""
    pattern = (WIDER if wider else PATTERNS)[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)

    def located(hits: Column) -> Column:
        sizes = F.transform(hits, lambda h: F.char_length(h["gap"]) + F.char_length(h["value"]))
        return _let(sizes, lambda s: _let(_block_totals(s), lambda blocks: F.transform(hits, lambda h, i: F.struct(
            F.lit(kind).alias("kind"), (_before(i, s, blocks) + F.char_length(h["gap"])).alias("first"),
            F.char_length(h["value"]).alias("length"), F.lit(wider).alias("wider"), _valid(kind, h["value"]).alias("valid"),
            _near(kind, h["value"]).alias("near"),
            F.right(h["gap"], F.lit(40)).rlike(rf"(?iu)\b(?:{GAZETTEER[kind]})\b").alias("cue"),
            (~F.right(h["gap"], F.lit(1)).rlike(r"[\p{L}\p{N}._/=-]") &
             ~F.left(h["after"], F.lit(1)).rlike(r"[\p{L}\p{N}_/=-]")).alias("apart")))))

    def paired(g: Column) -> Column:
        return F.zip_with(F.zip_with(found, F.slice(g, F.lit(1), F.size(g) - 1), lambda v, b: F.struct(v.alias("value"), b.alias("gap"))),
                          F.slice(g, F.lit(2), F.size(g)), lambda h, a: F.struct(h["value"].alias("value"), h["gap"].alias("gap"), a.alias("after")))
    none = F.lit(None).cast("array<struct<kind:string,first:int,length:int,wider:boolean,valid:boolean,near:boolean,cue:boolean,apart:boolean>>")
    sign = None if wider else {"email": "@", "phone": "+"}.get(kind)
    whole = F.filter(_let(_let(gaps, paired), located), lambda m: m["valid"] | m["near"])
    return F.coalesce(F.when(F.contains(text, F.lit(sign)), whole).otherwise(none) if sign else whole, F.array())


def fit_labelers(patterns: list[Row], rounds: int = 50) -> set[tuple]:
    """Vote patterns ``(kind, valid, cue, apart)`` that mean personal data.

    ``patterns`` holds how often each occurs: at most 40 rows, whatever the
    corpus size. Expectation-maximisation for two classes and independent
    votes starts from the format vote and gives every pattern a probability.
    The final classifier learns from these what the gazetteer and the
    surroundings alone say about a span of a kind; a span is added where both
    agree and it is over 90 per cent sure.
    """
    chance = {p: 0.95 if p.valid else 0.6 if p.cue and p.apart else 0.05 for p in patterns}
    for _ in range(rounds):
        mass = {c: sum(p.n * (chance[p] if c else 1 - chance[p]) for p in patterns) + 2 for c in (0, 1)}
        rate = {(c, v): (1 + sum(p.n * (chance[p] if c else 1 - chance[p]) for p in patterns if p[v])) / mass[c]
                for c in (0, 1) for v in ("valid", "cue", "apart")}
        for p in patterns:
            odds = log(mass[1] / mass[0]) + sum(
                log(rate[1, v] / rate[0, v]) if p[v] else log((1 - rate[1, v]) / (1 - rate[0, v]))
                for v in ("valid", "cue", "apart"))
            chance[p] = 1 / (1 + exp(-max(-30.0, min(30.0, odds))))
    sure = {p: sum(q.n * chance[q] for q in patterns if (q.kind, q.cue, q.apart) == (p.kind, p.cue, p.apart)) /
            sum(q.n for q in patterns if (q.kind, q.cue, q.apart) == (p.kind, p.cue, p.apart)) for p in patterns}
    return {(p.kind, p.valid, p.cue, p.apart) for p in patterns if p.cue and p.apart and sure[p] > 0.9}


def find_personal_data(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """One row per document: ``keys`` and ``spans``, an array of ``(kind,
    first, last, valid)`` by kind (email, ip, card, phone, secret), then
    position.

    ``valid`` marks spans of the plain patterns with a valid format; the others
    were added by the labelers. Positions are code points, end exclusive. NULL
    and empty texts have no spans, texts of any length are read whole, repeated
    rows stay repeated, and an empty table gives no rows. The texts are read
    once; only vote counts reach the driver.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    found = [matches(value, k) for k in PATTERNS if k != "phone"]
    phones = F.array_sort(F.concat(matches(value, "phone"), matches(value, "phone", wider=True)))
    rows = store(docs.select(F.struct(*keys).alias("keys"), F.concat(*found, phones, matches(value, "secret", wider=True)).alias("found")),
                 "pii_candidates")
    votes = (rows.select(F.inline("found")).groupBy("kind", "valid", "cue", "apart")
             .agg(F.count(F.lit(1)).alias("n")).collect())
    added = fit_labelers(votes)

    def wanted(m: Column) -> Column:
        out = m["valid"] & ~m["wider"]
        for kind, valid, cue, apart in sorted(added):
            out |= (m["kind"] == kind) & (m["valid"] == valid) & (m["cue"] == cue) & (m["apart"] == apart)
        return out
    spans = F.transform(F.filter("found", wanted), lambda m: F.struct(
        m["kind"].alias("kind"), m["first"].alias("first"), (m["first"] + m["length"]).alias("last"), (m["valid"] & ~m["wider"]).alias("valid")))
    return rows.select("keys.*", spans.alias("spans"))
