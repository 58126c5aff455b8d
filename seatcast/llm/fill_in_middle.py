"""Fill-in-the-middle rearrangement of training texts.

Two cuts part a text into prefix, middle and suffix, and the middle moves to the end,
so that a model learns to fill gaps.  Markers name the parts:

    psm  <P>prefix<S>suffix<M>middle
    spm  <S>suffix<P>prefix<M>middle

All texts of an Arrow batch are moved at once.  Each part moves as a whole, so the
distance from a byte's place to its new place only changes where a part starts.  Those
changes are a difference array; its running sum is the shift of every byte, by which a
scatter builds the outputs.  The same shifts, read from the markers in an output, gather
the text back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.llm.texts import pieces, text_bytes

MARKS = {"prefix": b"<P>", "suffix": b"<S>", "middle": b"<M>"}
MARK_BYTES = 3
# The order of the parts in each form's output.
FORMS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
PLAIN = "plain"
# Bytes whose shifts are held at once, so that a very long text needs little more memory
# than itself.
WINDOW = 1 << 20


def moves(starts: np.ndarray, shifts: np.ndarray, total: int) -> Iterator[tuple[slice, np.ndarray]]:
    """Old places (as slices) and new places of ``total`` bytes.

    ``starts`` holds the first byte of each part, rising, and ``shifts`` how far the part
    moves.  Of parts that start at one byte, all but the last are empty.
    """
    changes = np.diff(shifts, prepend=0)
    shift = 0
    for a in range(0, total, WINDOW):
        b = min(a + WINDOW, total)
        x, y = np.searchsorted(starts, (a, b))
        steps = np.zeros(b - a, np.int64)
        np.add.at(steps, starts[x:y] - a, changes[x:y])
        steps[0] += shift
        run = np.cumsum(steps)
        shift = run[-1]
        yield slice(a, b), run + np.arange(a, b)


class Layout:
    """Where the parts of several texts stand, in the texts and in the outputs.

    ``sizes`` has a row for each text: the bytes of prefix, middle and suffix.  A plain
    text is all prefix and gets no markers.
    """

    def __init__(self, sizes: np.ndarray, forms: np.ndarray) -> None:
        prefix, middle, suffix = sizes.T
        marked = forms != PLAIN
        text = sizes.sum(1)
        self.text_bounds = np.concatenate(([0], np.cumsum(text)))
        self.out_bounds = np.concatenate(([0], np.cumsum(text + marked * len(MARKS) * MARK_BYTES)))
        begin, out = self.text_bounds[:-1], self.out_bounds[:-1]
        spm = forms == "spm"
        places = {"prefix": np.where(spm, suffix + 2 * MARK_BYTES, marked * MARK_BYTES),
                  "suffix": np.where(spm, MARK_BYTES, prefix + 2 * MARK_BYTES),
                  "middle": prefix + suffix + 3 * MARK_BYTES}
        places = {part: out + place for part, place in places.items()}
        self.marks = {part: place[marked] - MARK_BYTES for part, place in places.items()}
        starts = np.stack((begin, begin + prefix, begin + prefix + middle), 1)
        targets = np.stack((places["prefix"], places["middle"], places["suffix"]), 1)
        # A plain text is one part; its other two would start where the next text does.
        used = np.stack((np.ones(len(sizes), bool), marked, marked), 1)
        self.starts, self.shifts = starts[used], (targets - starts)[used]

    def scatter(self, texts: np.ndarray) -> np.ndarray:
        out = np.zeros(self.out_bounds[-1], np.uint8)
        for old, new in moves(self.starts, self.shifts, len(texts)):
            out[new] = texts[old]
        for part, at in self.marks.items():
            for i, byte in enumerate(MARKS[part]):
                out[at + i] = byte
        return out

    def gather(self, outputs: np.ndarray) -> np.ndarray:
        texts = np.zeros(self.text_bounds[-1], np.uint8)
        for old, new in moves(self.starts, self.shifts, len(texts)):
            texts[old] = outputs[new]
        return texts


def cut_sizes(data: np.ndarray, bounds: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Bytes of prefix, middle and suffix of texts cut after so many code points."""
    starts = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    at = np.searchsorted(starts, bounds[:-1])
    a, b = starts[at + first], starts[at + second]
    return np.stack((a - bounds[:-1], b - a, bounds[1:] - b), 1)


def marked_sizes(data: np.ndarray, bounds: np.ndarray, forms: np.ndarray) -> np.ndarray:
    """Bytes of prefix, middle and suffix, from the markers in the outputs."""
    sizes = np.zeros((len(forms), 3), np.int64)
    sizes[:, 0] = np.diff(bounds)
    found = {}
    inner = np.flatnonzero(data[:-2] == ord("<")) if len(data) > 2 else np.zeros(0, np.int64)
    inner = inner[data[inner + 2] == ord(">")]
    owner = np.searchsorted(bounds, inner, side="right") - 1
    whole = (forms[owner] != PLAIN) & (inner + MARK_BYTES <= bounds[owner + 1])
    for part, mark in MARKS.items():
        found[part] = inner[whole & (data[inner + 1] == mark[1])]
    for form, order in FORMS.items():
        rows = np.flatnonzero(forms == form)
        at = [found[part][np.searchsorted(found[part], bounds[rows])] for part in order]
        ends = [*at[1:], bounds[rows + 1]]
        for part, a, b in zip(order, at, ends, strict=True):
            sizes[rows, ("prefix", "middle", "suffix").index(part)] = b - a - MARK_BYTES
    return sizes


def as_strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data))


def forms_of(piece: pa.RecordBatch) -> np.ndarray:
    return piece.column("form").to_numpy(zero_copy_only=False).astype(str)


def draw(seed: int, part: int) -> Column:
    """A repeatable number below 2**32 for each document, from its identifier."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    return F.conv(F.substring(F.sha2(key.cast("binary"), 256), 8 * part + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 1, rate: int = 90, spm_rate: int = 20) -> DataFrame:
    """Each text with its middle moved to the end.

    ``rate`` percent of the documents are rearranged, ``spm_rate`` percent of those with the
    suffix first.  Takes ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per input row: ``doc_id``, ``n`` (code points), ``form``, ``prefix_chars``,
    ``middle_chars`` (NULL where the form is plain) and ``output``.

    A NULL text counts as empty.  Empty texts, and those that hold a marker themselves, stay
    plain.  The draw depends on ``doc_id`` alone, so rows that repeat one share it, and rows
    without one share the draw of an empty identifier.
    """
    text = F.coalesce("text", F.lit(""))
    marked = F.lit(False)
    for mark in MARKS.values():
        marked = marked | F.contains(text, F.lit(mark.decode()))
    rows = docs.select("doc_id", text.alias("text"), F.char_length(text).cast("long").alias("n"),
                       marked.alias("marked"))
    one, two = draw(seed, 0) % (F.col("n") + 1), draw(seed, 1) % (F.col("n") + 1)
    plain = (F.col("n") == 0) | F.col("marked") | (draw(seed, 2) % 100 >= rate)
    form = F.when(plain, PLAIN).when(draw(seed, 3) % 100 < spm_rate, "spm").otherwise("psm")
    cut = F.col("form") != PLAIN
    rows = rows.select("doc_id", "text", "n", form.alias("form"), F.least(one, two).alias("first"),
                       F.greatest(one, two).alias("second")).select(
        "doc_id", "text", "n", "form", F.when(cut, F.col("first")).alias("prefix_chars"),
        F.when(cut, F.col("second") - F.col("first")).alias("middle_chars"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            data, bounds = text_bytes(piece.column("text"))
            first, middle = (piece.column(c).fill_null(0).to_numpy(zero_copy_only=False)
                             for c in ("prefix_chars", "middle_chars"))
            forms = forms_of(piece)
            sizes = cut_sizes(data, bounds, first, first + middle)
            sizes[forms == PLAIN] = 0
            sizes[:, 0] += np.where(forms == PLAIN, np.diff(bounds), 0)
            layout = Layout(sizes, forms)
            columns = {name: piece.column(name) for name in piece.schema.names if name != "text"}
            yield pa.RecordBatch.from_pydict(
                {**columns, "output": as_strings(layout.scatter(data), layout.out_bounds)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n long, form string, prefix_chars long, "
                                "middle_chars long, output string")


def restored(outputs: DataFrame) -> DataFrame:
    """The original texts, from ``output`` and ``form`` alone.

    ``text`` takes the place of ``output``; all other columns pass.  A NULL output gives an
    empty text.
    """
    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in outputs.schema if f.name != "output"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "output"):
            data, bounds = text_bytes(piece.column("output"))
            forms = forms_of(piece)
            layout = Layout(marked_sizes(data, bounds, forms), forms)
            columns = {name: piece.column(name) for name in piece.schema.names if name != "output"}
            yield pa.RecordBatch.from_pydict(
                {**columns, "text": as_strings(layout.gather(data), layout.text_bounds)})

    return outputs.mapInArrow(run, ", ".join([*schema, "text string"]))
