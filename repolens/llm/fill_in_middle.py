"""Turn documents into fill-in-the-middle examples.

A document is cut at two places into prefix, middle and suffix, and the pieces
are put together again with the middle last, each behind its marker. The cuts
and the form depend on a document's id and a seed only.

Texts are taken apart and rebuilt a batch at a time with Arrow arrays: every
code point becomes an entry of its text's list, the flattened entries get their
place in the text, each piece keeps the places that are its own, and its lists
are joined to texts again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")

# Bytes of text that are taken apart at once, and bytes of text per result
# batch. A longer text is taken apart in several steps.
UNITS_AT_ONCE = 1 << 20
TEXT_AT_ONCE = 1 << 23


def _pieces(texts: pa.LargeStringArray, first: np.ndarray, second: np.ndarray) -> list[pa.Array]:
    """Prefix, middle and suffix of every text: its code points before
    ``first``, from there to ``second``, and the rest."""
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if ends[0] == ends[-1]:
        return [pa.array([""] * len(texts), pa.large_string())] * 3
    data = np.frombuffer(texts.buffers()[2], np.uint8)
    found: list[list[pa.Array]] = [[], [], []]
    seen = np.zeros(len(texts), np.int64)
    at = int(ends[0])
    while at < ends[-1]:
        upto = min(at + UNITS_AT_ONCE, int(ends[-1]))
        while upto < ends[-1] and data[upto] & 0xC0 == 0x80:
            upto += 1
        starts = np.flatnonzero(data[at:upto] & 0xC0 != 0x80)
        units = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(np.append(starts, upto - at)), pa.py_buffer(data[at:upto]))
        bounds = np.searchsorted(starts, np.clip(ends, at, upto) - at)
        lists = pa.LargeListArray.from_arrays(pa.array(bounds, pa.int64()), units)
        flat, parents = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
        ordinals = np.arange(len(flat)) - bounds[parents] + seen[parents]
        role = (ordinals >= first[parents]).astype(np.int8) + (ordinals >= second[parents])
        for piece, parts in enumerate(found):
            own = role == piece
            counts = np.bincount(parents[own], minlength=len(texts))
            rebuilt = pa.LargeListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int64()), pc.filter(flat, pa.array(own)))
            parts.append(pc.binary_join(rebuilt, pa.scalar("", pa.large_string())))
        seen += np.diff(bounds)
        at = upto
    return [pc.binary_join_element_wise(*parts, pa.scalar("", pa.large_string())) for parts in found]


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with at most ``TEXT_AT_ONCE`` bytes of text,
    or of one row with a longer text."""
    ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(ends, before + TEXT_AT_ONCE, "right")))
        yield batch.slice(at, upto - at)
        at = upto


def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches ``(about, text, form, first, second)`` to ``(about, output)``."""
    for batch in batches:
        for rows in _slices(batch):
            first, second = (rows[c].to_numpy(zero_copy_only=False) for c in ("first", "second"))
            prefix, middle, suffix = _pieces(rows["text"].cast(pa.large_string()), first, second)
            plain, swapped = pc.equal(rows["form"], "plain"), pc.equal(rows["form"], "spm")

            def marker(one: str, other: str) -> pa.Array:
                return pc.if_else(plain, "", pc.if_else(swapped, one, other)).cast(pa.large_string())
            output = pc.binary_join_element_wise(
                marker(SUFFIX, PREFIX), pc.if_else(swapped, suffix, prefix), marker(PREFIX, SUFFIX),
                pc.if_else(swapped, prefix, suffix), marker(MIDDLE, MIDDLE), middle, pa.scalar("", pa.large_string()))
            yield pa.RecordBatch.from_arrays([rows["about"], output.cast(pa.string())], ["about", "output"])


def fill_in_middle(docs: DataFrame, keys: list[str], text: str = "text", id_column: str = "doc_id", seed: int = 1,
                   plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """One row per document: ``keys``, ``n`` (code points), ``form``,
    ``prefix_chars``, ``middle_chars`` and ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain``: the text as it is, for ``plain_percent`` of the documents, for
    empty and NULL texts and for texts that hold a marker themselves. Piece
    sizes are NULL for plain texts.

    Any text length works; a long text is taken apart in steps. Rows with the
    same id and text give the same result, a NULL id counts as an empty one,
    and an empty table gives no rows.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring("digest", at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)]
    held = F.lit(False)
    for marker in MARKERS:
        held |= F.col("text").contains(marker)
    cut = (docs.select(F.struct(*keys).alias("keys"), F.coalesce(F.col(text), F.lit("")).alias("text"), digest.alias("digest"))
           .withColumn("n", F.char_length("text").cast("long"))
           .withColumn("form", F.when((F.col("n") == 0) | held | (draws[2] % 100 >= 100 - plain_percent), "plain")
                       .when(draws[3] % 100 < suffix_first_percent, "spm").otherwise("psm"))
           .withColumn("a", draws[0] % (F.col("n") + 1)).withColumn("b", draws[1] % (F.col("n") + 1)))
    whole = F.col("form") == "plain"
    rows = cut.select(
        "text", "form", F.when(whole, F.col("n")).otherwise(F.least("a", "b")).alias("first"),
        F.when(whole, F.col("n")).otherwise(F.greatest("a", "b")).alias("second"), "keys", "n").select(
        F.struct("keys", "n", "form", F.when(F.col("form") != "plain", F.col("first")).alias("prefix_chars"),
                 F.when(F.col("form") != "plain", F.col("second") - F.col("first")).alias("middle_chars")).alias("about"),
        "text", "form", "first", "second")
    schema = f"about {rows.schema['about'].dataType.simpleString()}, output string"
    return rows.mapInArrow(rearrange, schema).select(
        "about.keys.*", "about.n", "about.form", "about.prefix_chars", "about.middle_chars", "output")


def restored(output: Column, form: Column) -> Column:
    """The original text, from an output and its form."""
    pieces = F.split(output, "|".join(MARKERS), -1)
    return (F.when(form == "psm", F.concat(pieces[1], pieces[3], pieces[2]))
            .when(form == "spm", F.concat(pieces[2], pieces[3], pieces[1])).otherwise(output))
