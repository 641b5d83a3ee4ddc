"""A small made-up corpus with awkward rows: NULL and empty texts, texts
without words or letters, a very long text, ties, exact and near copies,
repeated rows, and extra columns named like the operators' own."""

from __future__ import annotations

import random

import pytest

SCHEMA = ("doc_id bigint, text string, lang string, source string, size string, keys string, row string, "
          "shard string, fp string, id string, n string, item string, target double")


def _sentence(rng: random.Random, words: list[str], n: int) -> str:
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="session")
def benchmark_rows() -> list[tuple]:
    rng = random.Random(5)
    words = [f"b{i}" for i in range(60)] + ["the", "of"]
    rows = [(i, _sentence(rng, words, 30)) for i in range(8)]
    return rows + [(100, rows[0][1]), (101, "Short exact item"), (102, "single"), (103, ""), (104, None), (105, "..."),
                   (106, _sentence(rng, words, 13)), (107, "the the the the the the the the the the the the the the the"),
                   (None, "an item without an id that has more than thirteen words in it for sure")]


@pytest.fixture(scope="session")
def corpus_rows(benchmark_rows) -> list[tuple]:
    rng = random.Random(3)
    english = "the of and weather house river stone walking under green light evening table window quiet".split()
    french = "le la et maison rivière pierre lumière soirée fenêtre était très forêt être où ça".split()
    texts: list[tuple[str | None, str | None]] = []
    for i in range(60):
        lang, words = ("en", english) if i % 3 else ("fr", french)
        texts.append((_sentence(rng, words, rng.randint(3, 120)).capitalize() + ".", lang))
    long = _sentence(rng, english, 40_000)
    texts += [(None, "en"), ("", "en"), ("", None), ("   \t\n ", "en"), ("12 34 !!", None), ("A", "en"), ("\U0001F600 é", "fr"),
              (long, "en"), (long.replace("river", "brook", 3), "en"), (long, None), ("ÉCOLE Straße", "fr"), ("École Straße", "fr"),
              ("x\x00y z\x1c w\x85v u", None)]
    texts += [(texts[5][0], "en")] * 12 + [(texts[5][0].upper(), "en")] * 3
    for i, (_, item) in enumerate(benchmark_rows):
        texts.append((f"{_sentence(rng, english, 20)}, {(item or '').upper()}! {_sentence(rng, english, 15 + 90 * (i % 4))}", "en"))
    texts += [(f"intro words {benchmark_rows[1][1]} then {benchmark_rows[2][1][:60]} end", "en"),
              (benchmark_rows[3][1], "en"), ("the " * 40, "en"), ("single", "en"), ("short exact short exact item item", "en")]
    rows = [(i, text, lang, [None, "", "a", "b", "b", "b", "é"][i % 7]) for i, (text, lang) in enumerate(texts)]
    rows += [(rows[7]), (rows[7]), (None, texts[5][0], "en", "a"), (None, "the lone row without an id", "en", "b")]
    return [(*r, "x", "x", "x", "x", "x", "x", "x", "x", 0.5) for r in rows]


@pytest.fixture(scope="session")
def corpus(spark, corpus_rows):
    return spark.createDataFrame(corpus_rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def benchmark(spark, benchmark_rows):
    return spark.createDataFrame(benchmark_rows, "item_id bigint, text string")


@pytest.fixture(scope="session")
def nothing(corpus):
    return corpus.limit(0)


@pytest.fixture
def as_tables(tmp_path):
    """Writes DataFrames as the tables of a data folder."""
    def write(**tables):
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return write
