"""Token totals by source, language and tokenizer version, kept by deltas.

A batch of changes carries, per document, the count before and after: no
before is an insert, no after a delete, both a revision. A batch is reduced to
signed sums and written once; the totals are the sums over all batches.

Counting is the only step that reads texts. Keep the counts with the document's
id and join changes to those, so that no text is ever shuffled.
"""

from __future__ import annotations

import base64
import functools
import os

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.session import complete_copies, store_once

GROUP = ["source", "lang", "tokenizer"]
COUNTED = "struct<source: string, lang: string, tokenizer: string, tokens: bigint>"

WORDS = r"[^\x20\x09-\x0D]+"

# How byte-pair vocabularies of this kind split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache
def _encoding(ranks: str, folder: str | None) -> tiktoken.Encoding:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], ranks), "rb") as lines:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(ranks, pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


def word_tokens(text: Column) -> Column:
    """Runs of characters other than white space; NULL text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def subword_tokens(text: Column, ranks: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> Column:
    """Tokens of a byte-pair vocabulary in a rank file; NULL text has none.

    The file lies in ``folder``, or in the one that ``TOKENIZER_DIR`` names,
    on every worker. Strings of special tokens are ordinary text."""
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        encoding = _encoding(ranks, folder)
        return pa.array([len(encoding.encode_ordinary(t.as_py())) if t.is_valid else 0 for t in texts], pa.int64())
    return count(text)


# Tokenizers by versioned name.
TOKENIZERS = {"words-1": word_tokens, "byte-bpe-50k": subword_tokens}


def counted(source: Column, lang: Column, tokenizer: str, tokens: Column) -> Column:
    """A document's count under one tokenizer, as changes hold it."""
    return F.struct(source.cast("string").alias("source"), lang.cast("string").alias("lang"),
                    F.lit(tokenizer).alias("tokenizer"), tokens.alias("tokens")).cast(COUNTED)


def signed_totals(changes: DataFrame) -> DataFrame:
    """Signed documents and tokens per group from ``changes (before, after)``.

    Summed in each task first, so a source with a third of all rows costs one
    row per task. A revision that moves a document between groups takes it
    from one and adds it to the other. NULL sources and languages are groups.
    Repeated changes count each time, and no changes give no rows."""
    return (changes.selectExpr("inline(array(struct(before AS c, -1L AS sign), struct(after AS c, 1L AS sign)))")
            .filter("c IS NOT NULL").groupBy(*[F.col(f"c.{g}").alias(g) for g in GROUP])
            .agg(F.sum("sign").alias("documents"), F.sum(F.expr("sign * c.tokens")).alias("tokens")))


def commit(changes: DataFrame, table: str, batch: str) -> bool:
    """Add a batch of changes to the rollup in folder ``table`` exactly once.

    Returns False, without reading the changes, if the batch is already
    there. What a run that was cut off left behind does not count, and the
    batch is written anew."""
    if complete_copies(changes.sparkSession, f"{table}/batch={batch}/copy=*"):
        return False
    store_once(signed_totals(changes), f"{table}/batch={batch}")
    return True


def totals(spark: SparkSession, table: str, batches: list[str] | None = None) -> DataFrame:
    """Current totals over all committed batches, or over the committed ones
    of ``batches``; groups whose documents are all gone are left out.

    A batch written twice by runs that raced counts once."""
    first = {copy.rpartition("/")[0]: copy for copy in reversed(complete_copies(spark, f"{table}/batch=*/copy=*"))}
    done = [copy for folder, copy in first.items()
            if batches is None or folder.rpartition("/batch=")[2] in batches]
    schema = "source string, lang string, tokenizer string, documents bigint, tokens bigint"
    rows = spark.read.schema(schema).parquet(*done) if done else spark.createDataFrame([], schema)
    return (rows.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .filter("documents != 0 OR tokens != 0"))
