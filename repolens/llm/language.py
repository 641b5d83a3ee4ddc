"""Language identification with interpolated Kneser-Ney character models.

All languages share sorted arrays of four-character keys, one row of
log-probabilities per key and a column per language, so a text's characters
are looked up once for all languages. The language with the lowest
cross-entropy per character wins; texts that fit none are rejected.

No sequence is left out. Where a corpus has more than one process can hold,
the model is a table: a log-probability is then a sum of weights of the
sequence, its endings and their contexts. The most frequent sequences are held
in memory with their sums, and only the others of a text are joined to it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.llm.columns import row_key
from repolens.session import store

ORDER = 4
SPACE = 32
PIECE = 1 << 16
COUNTED_AT_ONCE = 1 << 20
UNKNOWN = "und"
FOUND = "lang string, score double, entropy double, letters bigint, accepted boolean"
FOUND_TYPE = pa.struct({"lang": pa.string(), "score": pa.float64(), "entropy": pa.float64(), "letters": pa.int64(),
                        "accepted": pa.bool_()})

# What a sequence's log-probability is made of: each of its endings, and what
# comes before the last character of each.
PARTS = ", ".join(f"struct({k} AS level, {role} AS is_context, {key} AS part)" for k in range(ORDER, 0, -1)
                  for end in [f"(gram & {2 ** (16 * k) - 1})" if k < ORDER else "gram"]
                  for role, key in (("false", end), ("true", f"shiftrightunsigned({end}, 16)")))


@cache
def _letters() -> np.ndarray:
    """16-bit code of every character: letters keep theirs (folded), the rest are a space."""
    return np.fromiter(((c & 0xFFFF or 1) if chr(c).isalpha() else SPACE for c in range(0x110000)), np.uint16)


def grams_of(text: str | None) -> tuple[np.ndarray, int]:
    """Packed character sequences of a lower-cased text and its number of
    letters. Runs of other characters count as one space."""
    codes = _letters()[np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")]
    blank = codes == SPACE
    letters = len(codes) - int(blank.sum())
    if not letters:
        return np.zeros(0, np.uint64), 0
    codes = codes[~(blank & np.concatenate(([True], blank[:-1])))].astype(np.uint64)
    codes = np.concatenate((np.full(ORDER - 1, SPACE, np.uint64), codes, np.full(1, SPACE, np.uint64)))
    grams = codes[:len(codes) - ORDER + 1]
    for i in range(1, ORDER):
        grams = grams << np.uint64(16) | codes[i:len(codes) - ORDER + 1 + i]
    return grams, letters


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts ``(lang, gram, n)`` of the texts in one task, which holds
    back a bounded number of sequences over all languages."""
    held: dict[str, list[np.ndarray]] = defaultdict(list)
    size: dict[str, int] = defaultdict(int)

    def counts(lang: str) -> pa.RecordBatch:
        grams, n = np.unique(np.concatenate(held.pop(lang)), return_counts=True)
        size[lang] = 0
        return pa.record_batch({"lang": pa.array([lang] * len(grams), pa.string()), "gram": grams.view(np.int64), "n": n})

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            grams, _ = grams_of(text.as_py())
            held[lang].append(grams)
            size[lang] += len(grams)
            if sum(size.values()) > COUNTED_AT_ONCE:
                yield counts(max(size, key=size.get))
    yield from map(counts, list(held))


@dataclass
class LanguageModel:
    """``grams[k]`` are the sorted keys of k + 1 characters, ``logs[k]`` their
    log-probabilities by language, ``contexts`` and ``backoffs`` what an
    unseen continuation costs. ``usual`` and ``spread`` are the
    cross-entropy of held-back texts of each language and how far above it,
    times the root of the letters, a text may lie. Where ``weights`` is
    set, it is the whole model and ``grams`` and ``logs`` hold only the most
    frequent keys."""
    langs: list[str]
    grams: list[np.ndarray] = field(default_factory=list)
    logs: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    backoffs: list[np.ndarray] = field(default_factory=list)
    usual: np.ndarray | None = None
    spread: np.ndarray | None = None
    weights: DataFrame | None = None

    def look_up(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Log-probability of each key's last character, by language."""
        keys, logs = self.grams[order - 1], self.logs[order - 1]
        at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
        out = logs[at]
        missing = np.flatnonzero(keys[at] != grams)
        if len(missing):
            rest = grams[missing]
            if order == 1:
                out[missing] = self.backoffs[0][0] - np.log(2.0 ** 16)
                return out
            contexts = self.contexts[order - 1]
            at = np.minimum(np.searchsorted(contexts, rest >> np.uint64(16)), len(contexts) - 1)
            cost = np.where((contexts[at] == rest >> np.uint64(16))[:, None], self.backoffs[order - 1][at], 0)
            out[missing] = cost + self.look_up(rest & np.uint64(2 ** (16 * (order - 1)) - 1), order - 1)
        return out

    def entropies(self, text: str | None) -> tuple[np.ndarray, int]:
        """Nats per character by language, and the number of letters."""
        grams, letters = grams_of(text if self.langs else None)
        total = sum((self.look_up(grams[i:i + PIECE]).sum(axis=0, dtype=np.float64) for i in range(0, len(grams), PIECE)),
                    np.zeros(len(self.langs)))
        return -total / max(len(grams), 1), letters

    def held_part(self, text: str | None) -> dict:
        """Summed log-probabilities of the held keys, and all other keys."""
        grams, letters = grams_of(text)
        keys, total, rest = self.grams[0], np.zeros(len(self.langs)), []
        for i in range(0, len(grams), PIECE):
            piece = grams[i:i + PIECE]
            at = np.searchsorted(keys, piece)
            known = np.append(keys, ~np.uint64(0))[at] == piece
            total += self.logs[0][at[known]].sum(axis=0, dtype=np.float64)
            rest.append(piece[~known])
        rare, n = np.unique(np.concatenate(rest or [grams]), return_counts=True)
        return {"total": total, "length": len(grams), "letters": letters, "rare": rare.view(np.int64), "n": n}

    def verdict(self, nats: np.ndarray, letters: int) -> dict:
        if not letters or not self.langs:
            return {"lang": UNKNOWN, "score": 0.0, "entropy": None, "letters": 0, "accepted": False}
        best = int(np.argmin(nats))
        score = 1 / np.exp(np.minimum(letters, 20) * (nats[best] - nats)).sum()
        strange = self.usual is not None and \
            (nats[best] - self.usual[best]) * np.sqrt(min(letters, 200)) > self.spread[best]
        return {"lang": self.langs[best], "score": float(score), "entropy": float(nats[best]), "letters": letters,
                "accepted": not strange}


def kneser_ney(langs: list[str], grams: np.ndarray, counts: np.ndarray) -> LanguageModel:
    """Interpolated Kneser-Ney model from sorted keys and a matrix of counts
    by language. Lower orders count the distinct characters before a key."""
    levels = [(grams, counts.astype(np.float64))]
    for order in range(ORDER - 1, 0, -1):
        above, seen = levels[0]
        keys, to = np.unique(above & np.uint64(2 ** (16 * order) - 1), return_inverse=True)
        kinds = np.zeros((len(keys), len(langs)))
        np.add.at(kinds, to, seen > 0)
        levels.insert(0, (keys, kinds))
    model = LanguageModel(langs)
    lower = np.full((1, len(langs)), 2.0 ** -16)
    for order, (keys, seen) in enumerate(levels, 1):
        once, twice = (seen == 1).sum(axis=0), (seen == 2).sum(axis=0)
        cut = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
        contexts, to = np.unique(keys >> np.uint64(16), return_inverse=True)
        total, kinds = np.zeros((2, len(contexts), len(langs)))
        np.add.at(total, to, seen)
        np.add.at(kinds, to, seen > 0)
        back = np.where(total > 0, cut * kinds / np.maximum(total, 1), 1.0)
        if order > 1:
            below = keys & np.uint64(2 ** (16 * (order - 1)) - 1)
            lower = np.exp(model.logs[-1][np.searchsorted(model.grams[-1], below)])
        chance = np.maximum(seen - cut, 0) / np.maximum(total[to], 1) + back[to] * lower
        model.grams.append(keys)
        model.logs.append(np.log(chance).astype(np.float32))
        model.contexts.append(contexts)
        model.backoffs.append(np.log(back).astype(np.float32))
    return model


def kneser_ney_table(counts: DataFrame) -> DataFrame:
    """The model of :func:`kneser_ney` as rows ``(level, is_context, part,
    lang, weight)``, from rows ``(lang, gram, n)``. A key's log-probability is
    the sum of the weights of its ``PARTS`` less 16 ln 2; parts that a
    language lacks weigh nothing."""
    levels = [counts.selectExpr("lang", "gram AS part", "n")]
    for order in range(ORDER - 1, 0, -1):
        levels.insert(0, store(levels[0].groupBy("lang", F.expr(f"part & {2 ** (16 * order) - 1}").alias("part"))
                               .agg(F.count(F.lit(1)).alias("n")), "language_levels"))
    weights, lower = [], None
    for order, rows in enumerate(levels, 1):
        cuts = rows.groupBy("lang").agg(F.expr("count_if(n = 1) AS once"), F.expr("count_if(n = 2) AS twice")).selectExpr(
            "lang", "least(greatest(once / greatest(once + 2 * twice, 1), 0.1D), 0.9D) AS cut")
        rows = rows.withColumn("context", F.expr("shiftrightunsigned(part, 16)"))
        backs = store(rows.groupBy("lang", "context").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("kinds"))
                      .join(F.broadcast(cuts), "lang").selectExpr("lang", "context", "total", "cut", "cut * kinds / total AS back"), "language_contexts")
        rows = rows.join(backs, ["lang", "context"])
        if lower is None:
            rows = rows.withColumn("below", F.lit(2.0 ** -16))
        else:
            rows = rows.withColumn("ending", F.expr(f"part & {2 ** (16 * (order - 1)) - 1}")).join(
                lower.selectExpr("lang", "part AS ending", "chance AS below"), ["lang", "ending"])
        lower = store(rows.selectExpr("lang", "part", "(n - cut) / total + back * below AS chance", "back * below AS unseen"), "language_chances")
        weights += [lower.selectExpr(f"{order} AS level", "false AS is_context", "part", "lang", "ln(chance / unseen) AS weight"),
                    backs.selectExpr(f"{order} AS level", "true AS is_context", "context AS part", "lang", "ln(back) AS weight")]
    return reduce(DataFrame.unionByName, weights)


def _logs(grams: DataFrame, weights: DataFrame) -> DataFrame:
    """``(gram, lang, log)`` of distinct keys. Parts of at most one character
    are few and occur everywhere, so their weights are broadcast."""
    parts = grams.selectExpr("gram", f"inline(array({PARTS}))")
    short = "level - int(is_context) < 2"
    on = ["level", "is_context", "part"]
    found = parts.filter(f"NOT {short}").join(weights.filter(f"NOT {short}"), on).unionByName(
        parts.filter(short).join(F.broadcast(weights.filter(short)), on))
    return found.groupBy("gram", "lang").agg((F.sum("weight") - 16 * float(np.log(2))).alias("log"))


def _shared(docs: DataFrame, model: LanguageModel) -> Broadcast:
    return docs.sparkSession.sparkContext.broadcast(replace(model, weights=None))


def _scored(text: Column, model: Broadcast) -> Column:
    @F.arrow_udf(FOUND)
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([model.value.verdict(*model.value.entropies(x.as_py())) for x in texts], FOUND_TYPE)
    return of(text)


def _joined(docs: DataFrame, model: LanguageModel, text: str, name: str) -> DataFrame:
    """Like :func:`with_language`, for a model of which only a part is held."""
    shared = _shared(docs, model)
    kind = pa.struct({"total": pa.list_(pa.float64()), "length": pa.int64(), "letters": pa.int64(),
                      "rare": pa.list_(pa.int64()), "n": pa.list_(pa.int64())})

    @F.arrow_udf("total array<double>, length bigint, letters bigint, rare array<bigint>, n array<bigint>")
    def held(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.held_part(x.as_py()) for x in texts], kind)

    @F.arrow_udf(FOUND)
    def judged(totals: pa.Array, lengths: pa.Array, letters: pa.Array) -> pa.Array:
        return pa.array([shared.value.verdict(-np.array(t) / max(n, 1), k) for t, n, k in
                         zip(totals.to_pylist(), lengths.to_pylist(), letters.to_pylist())], FOUND_TYPE)

    keyed = docs.withColumn("text key", row_key(F.col(text)))
    parts = store(keyed.select("text key", held(F.col(text)).alias("h")).select("text key", "h.*"), "language_held").dropDuplicates(["text key"])
    rare = store(parts.selectExpr("`text key`", "inline(arrays_zip(rare, n))").toDF("text key", "gram", "n"), "language_rare")
    logs = store(_logs(rare.select("gram").distinct(), model.weights), "language_rare_logs")
    sums = rare.join(logs, "gram").groupBy("text key", "lang").agg(F.sum(F.expr("n * log")).alias("sum")) \
        .groupBy("text key").agg(F.map_from_entries(F.collect_list(F.struct("lang", "sum"))).alias("sums"))
    langs = F.array(*[F.lit(lang) for lang in model.langs])
    found = store(parts.drop("rare", "n").join(sums, "text key", "left").withColumn(
        "total", F.zip_with("total", langs, lambda t, lang: t + F.coalesce(F.col("sums")[lang], F.lit(0.0))))
        .select("text key", judged("total", "length", "letters").alias(name)), "language_found")
    return keyed.join(found, "text key").select(*[F.col(f"`{c}`") for c in docs.columns], name)


def _fit(counts: DataFrame, held_cells: int) -> LanguageModel:
    """The model of stored counts ``(lang, gram, n)``."""
    langs = sorted(r.lang for r in counts.select("lang").distinct().collect())
    if not langs:
        return LanguageModel([])
    sizes = counts.groupBy("gram").agg(F.sum("n").alias("total"))
    steps = sizes.groupBy(F.floor(F.log2("total")).alias("step")).agg(F.count(F.lit(1)).alias("n")).collect()
    held, least = 0, 0
    for row in sorted(steps, reverse=True):
        held += row.n
        if held * len(langs) > held_cells:
            least = 2 ** (row.step + 1)
            break
    weights = store(kneser_ney_table(counts), "language_weights") if least else None
    table = (_logs(sizes.filter(F.col("total") >= least).select("gram"), weights) if least else
             counts.select("gram", "lang", "n")).toArrow()
    grams, row = np.unique(table["gram"].to_numpy().view(np.uint64), return_inverse=True)
    matrix = np.zeros((len(grams), len(langs)))
    matrix[row, np.searchsorted(langs, table["lang"].to_pylist())] = table[2].to_numpy()
    if least:
        return LanguageModel(langs, [grams], [matrix.astype(np.float32)], weights=weights)
    return kneser_ney(langs, grams, matrix)


def _set_aside(labelled: DataFrame, rows: int) -> DataFrame:
    """``labelled`` with a flag ``aside`` on at most ``rows`` rows with letters
    of each language and at most a tenth of them. Equal texts stay together."""
    marked = labelled.withColumn("hash", F.when(F.col("text").rlike(r"\p{L}"), F.xxhash64("text")))
    sizes = marked.groupBy("lang").agg(F.count("hash").alias("size")).withColumn(
        "step", F.expr(f"greatest(1, size div {4 * rows})"))
    # Of about four times the rows needed, those of the lowest hashes.
    lowest = (marked.join(F.broadcast(sizes), "lang").filter("pmod(hash, step) = 0")
              .groupBy("lang", "size", "step", "hash").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("rows", F.expr("sum(n) OVER (PARTITION BY lang ORDER BY hash)"))
              .filter(f"rows <= least({rows}, size div 10)").groupBy("lang", "step").agg(F.max("hash").alias("last")))
    return marked.join(F.broadcast(store(lowest, "language_aside")), "lang", "left").selectExpr(
        "lang", "text", "coalesce(pmod(hash, step) = 0 AND hash <= last, false) AS aside")


def train(labelled: DataFrame, held_cells: int = 8_000_000, calibration_rows: int = 1_000) -> LanguageModel:
    """Fit the models on all rows of ``labelled (text, lang)`` with a lang.

    Up to ``calibration_rows`` rows of each language, a tenth at most, are left
    out of the counts to learn what cross-entropy is usual. A language without
    such rows, as any of fewer than ten, rejects no text. The driver and each
    Python worker hold at most ``held_cells`` log-probabilities of whole keys,
    one for each key and language; that bound changes where the others are
    looked up, not the result.
    """
    labelled = _set_aside(labelled.filter("lang IS NOT NULL").select(F.col("lang").cast("string").alias("lang"), "text"),
                          calibration_rows)
    model = _fit(store(labelled.filter("NOT aside").select("lang", "text").mapInArrow(_counted, "lang string, gram long, n long")
                       .groupBy("gram", "lang").agg(F.sum("n").alias("n")), "language_counts"), held_cells)
    if not model.langs:
        return model

    own = store(with_language(labelled.filter("aside"), model, name="s").select("lang", "s"),
                "language_calibration").filter("s.lang = lang").selectExpr(
        "lang", "s.entropy AS entropy", "least(s.letters, 200) AS letters")
    # Medians and quantiles, as some labelled texts are garbled. A text
    # that mixes two of the languages costs up to about a nat more per
    # character; over 200 letters that makes 14.
    usual = own.groupBy("lang").agg(F.expr("percentile(entropy, 0.5, letters)").alias("usual"))
    far = own.join(usual, "lang").withColumn("far", F.expr("abs(entropy - usual) * sqrt(letters)"))
    rows = far.groupBy("lang", "usual").agg(F.expr("percentile(far, 0.9)").alias("far")).collect()
    if rows:
        every = far.agg(F.expr("percentile(far, 0.9)")).first()[0]
        known = {r.lang: (r.usual, 3 * max(r.far, every) + 14) for r in rows}
        model.usual, model.spread = np.array([known.get(lang, (np.inf, 0.0)) for lang in model.langs]).T
    return model


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """Column ``struct(lang, score, entropy, letters, accepted)`` for a text.

    ``lang`` is the language of the lowest cross-entropy per character, or
    ``und`` for NULL texts and texts without letters, which are never
    accepted. ``score`` is the language's share of the likelihood over up to
    20 characters. ``accepted`` is false where the cross-entropy lies well over
    three times as far above the usual as that of nine in ten held-back texts of
    the language, or of all languages if those lie farther. A model
    trained on no rows answers ``und``. Ties go to the first language by name.
    Needs a model held as a whole; :func:`with_language` takes any.
    """
    if model.weights is not None:
        raise ValueError("this model is larger than memory; use with_language")
    return _scored(F.col(text), _shared(docs, model))


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text", name: str = "found") -> DataFrame:
    """``docs`` with the struct of :func:`identify` as column ``name``."""
    if model.weights is not None:
        return _joined(docs, model, text, name)
    return docs.withColumn(name, identify(docs, model, text))
