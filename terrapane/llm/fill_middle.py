"""Rewrite documents for fill-in-the-middle training.

A text is cut at two unit boundaries into prefix, middle and suffix, and
written with the middle last.  A unit is a word with the white space before
it, or white space at the end of the text.  The boundaries of a block of
texts form one :class:`~terrapane.llm.boundary_set.BoundarySet`, which turns
the drawn unit numbers into byte offsets.

Draws depend on the seed and the document's id alone, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from terrapane.llm.boundary_set import BoundarySet
from terrapane.llm.textbytes import SPACE, Block, blocks
from terrapane.sources.tables import table_path

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: The parts of a rewritten text, in order, for each form.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
_NEW = ("n", "form", "prefix_chars", "middle_chars", "output")


def unit_ends(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """End of every unit in the block, and the index of each text's first unit (one more at the end)."""
    _, end, _ = block.words()
    blank_end = (block.end > block.start) & SPACE[block.data[block.end - 1]]
    ends = np.sort(np.append(end, block.end[blank_end]))
    return ends, np.append(np.searchsorted(ends, block.start, "right"), len(ends))


def cut_offsets(block: Block, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Units of each text, and the byte offsets of its cuts: rows of ``draws``, each modulo units + 1."""
    ends, first = unit_ends(block)
    units = np.diff(first)
    number = np.sort(draws % (units + 1), axis=0)
    if not len(ends):
        return units, np.broadcast_to(block.start, number.shape)
    found = BoundarySet(ends).select(np.maximum(first[:-1] + number - 1, 0).ravel()).reshape(number.shape)
    return units, np.where(number > 0, found, block.start)


def _rewrite(names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in blocks(batches):
            get = lambda name: batch.column(batch.schema.get_field_index(name))
            form = get("form").to_pylist()
            units, (a, b) = cut_offsets(block, np.stack([get("draw_1").to_numpy(), get("draw_2").to_numpy()]))
            chars = np.append(0, np.cumsum((block.data & 0xC0) != 0x80))
            plain = pa.array([f == "plain" for f in form])
            counted = lambda start, end: pa.compute.if_else(plain, None, pa.array(chars[end] - chars[start]))
            texts = []
            for f, cuts in zip(form, zip(block.start, a, b, block.end)):
                piece = [block.data[s:e].tobytes() for s, e in zip(cuts, cuts[1:])]
                if f == "plain":
                    texts.append(b"".join(piece))
                else:
                    by = dict(zip((PREFIX, MIDDLE, SUFFIX), piece))
                    texts.append(b"".join(mark.encode() + by[mark] for mark in FORMS[f]))
            new = {"n": pa.array(units), "prefix_chars": counted(block.start, a), "middle_chars": counted(a, b),
                   "output": pa.array(texts, pa.binary()).cast(pa.string())}
            yield pa.RecordBatch.from_arrays([new[x] if x in new else get(x) for x in names], names=names)
    return run


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """The documents with n (units), form, prefix_chars, middle_chars and output.

    About ``percent`` of the documents are rewritten, ``suffix_first_percent``
    of them in form spm (suffix, prefix, middle), the others in form psm.  The
    rest are plain: their output is the text, and they have no prefix or
    middle.  Empty and null texts are plain with an empty output, and so is
    every text that holds one of the marks, since it could not be restored.
    Rows with the same doc_id get the same draws, and so do rows without one.
    Input columns with the names of new ones are replaced.
    """
    docs = docs.drop(*_NEW, "draw_1", "draw_2")
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = (F.when((text == "") | marked | (draw[2] % 100 >= percent), "plain")
            .when(draw[3] % 100 < suffix_first_percent, "spm").otherwise("psm"))
    schema = StructType(docs.schema.fields[:])
    for name in _NEW:
        schema = schema.add(name, StringType() if name in ("form", "output") else LongType())
    return (docs.select("*", form.alias("form"), draw[0].alias("draw_1"), draw[1].alias("draw_2"))
            .mapInArrow(_rewrite(schema.names), schema))


def restore_text(output: Column, form: Column) -> Column:
    """The original text of an output of :func:`fill_in_middle`."""
    piece = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    restored = output
    for name, marks in FORMS.items():
        order = [F.get(piece, F.lit(marks.index(m) + 1)) for m in (PREFIX, MIDDLE, SUFFIX)]
        restored = F.when(form == name, F.concat(*order)).otherwise(restored)
    return restored


def rewritten_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Units, form and cuts of every document, with digests of the rewritten and of the restored text."""
    out = fill_in_middle(spark.read.parquet(table_path(sf_dir, "documents")))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return out.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                      digest(F.col("output")).alias("output_sha256"),
                      digest(restore_text(F.col("output"), F.col("form"))).alias("restored_sha256"))
