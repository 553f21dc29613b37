"""Compress vectors to short codes: one codebook entry per part of the vector.

Components become integers, so every distance and mean is exact and does not
depend on how rows are spread over tasks.  Each vector is cut into equal parts,
and each part is replaced by the nearest entry of that part's codebook.

Finding the nearest entry is sped up by a grid.  A part falls into a cell, a box
of ``CELL`` units a side.  An entry whose least distance to the box exceeds
another entry's greatest distance can be nearest to no point in it.  The other
entries are remembered for the cell, and only those are compared with the part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
# Side of a grid cell in units of 1 / SCALE, as a power of two.
CELL_BITS = 5
# Cells remembered by a task for each part; the memory is emptied when it is full.
CELLS = 1 << 16
# Vectors compared at once, as all distances of a piece are held together.
ROWS = 1024
# Greatest component whose squared distances fit 64 bits at any usual length.
LARGEST = 1 << 26


def whole_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """Keep vectors without null or non-finite components, and turn components into integers in ``units``.

    Vectors without any component are dropped, too.
    """
    x = F.col(vector)
    usable = x.isNotNull() & (F.size(x) > 0) & ~F.exists(x, lambda v: v.isNull() | F.isnan(v)
                                                         | (F.abs(v) == float("inf")))
    units = F.transform(x, lambda v: F.floor(v.cast("double") * SCALE))
    # A conditional, as filters may be evaluated after what they guard.
    return vectors.withColumn("units", F.when(F.coalesce(usable, F.lit(False)), units)).filter("units is not null")


class NearestEntry:
    """Finds each part's nearest codebook entry among those that its grid cell has left."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.cells: dict[bytes, np.ndarray] = {}

    def _left(self, cells: np.ndarray) -> np.ndarray:
        """Which entries may be nearest to some point of each cell, one row of booleans per cell."""
        low, side = cells << CELL_BITS, (1 << CELL_BITS) - 1
        reach = int(max(np.abs(low).max(), np.abs(self.entries).max())) + side
        # Half the memory does for the usual small components.
        kind = np.int32 if 4 * reach * reach * cells.shape[1] < 1 << 31 else np.int64
        least = np.zeros((len(cells), len(self.entries)), kind)
        most = np.zeros_like(least)
        for i in range(cells.shape[1]):
            # Few values occur in one dimension, so their distances are computed once.
            values, at = np.unique(low[:, i], return_inverse=True)
            under = values[:, None] - self.entries[None, :, i]
            over = -under - side
            least += (np.maximum(np.maximum(under, over), 0) ** 2).astype(kind)[at]
            most += (np.maximum(np.abs(under), np.abs(over)) ** 2).astype(kind)[at]
        return least <= most.min(axis=1, keepdims=True)

    def __call__(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of the nearest entry, ties to the lower, and the squared distance."""
        cells, at = np.unique(parts >> CELL_BITS, axis=0, return_inverse=True)
        keys = [cell.tobytes() for cell in cells]
        new = [i for i, key in enumerate(keys) if key not in self.cells]
        if len(self.cells) + len(new) > CELLS:
            self.cells, new = {}, list(range(len(keys)))
        if new:
            cell, entry = np.nonzero(self._left(cells[new]))
            bounds = np.searchsorted(cell, np.arange(len(new) + 1)).tolist()
            self.cells |= {keys[i]: entry[a:b] for i, a, b in zip(new, bounds, bounds[1:], strict=False)}
        left = [self.cells[key] for key in keys]
        counts = np.fromiter(map(len, left), np.int64, len(left))
        starts, every = np.cumsum(counts) - counts, np.concatenate(left)
        own = counts[at]
        first = np.cumsum(own) - own
        entry = every[np.repeat(starts[at] - first, own) + np.arange(own.sum())]
        distance = ((np.repeat(parts, own, axis=0) - self.entries[entry]) ** 2).sum(axis=1)
        nearest = np.minimum.reduceat(distance, first)
        # Entries stand in ascending order, so the least index among equals is the first.
        index = np.where(distance == np.repeat(nearest, own), entry, len(self.entries))
        return np.minimum.reduceat(index, first), nearest


def _assigned(batch: pd.Series, books: list[NearestEntry]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pieces of a batch: their parts, the nearest entries' indexes, and the squared distances."""
    parts = len(books)
    for i in range(0, len(batch), ROWS):
        units = np.stack(batch.iloc[i:i + ROWS].to_list())
        if np.abs(units).max() > LARGEST:
            raise OverflowError(f"a component is greater than {LARGEST // SCALE}")
        values = units.reshape(len(units), parts, -1)
        found = [book(values[:, p]) for p, book in enumerate(books)]
        yield values, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def refine(units: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Replace each entry by the mean of the parts nearest to it, rounded down; unused entries stay."""
    parts, entries, width = codebooks.shape

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        books = [NearestEntry(book) for book in codebooks]
        total = np.zeros((width + 1, parts * entries), np.int64)
        for batch in batches:
            for values, index, _ in _assigned(batch["units"], books):
                place = (index + entries * np.arange(parts)).ravel()
                # The sums of a piece are whole numbers that a double holds exactly.
                for column, x in enumerate(values.reshape(-1, width).T):
                    total[column] += np.bincount(place, x, parts * entries).astype(np.int64)
                total[width] += np.bincount(place, minlength=parts * entries)
        column, place = np.nonzero(total)
        yield pd.DataFrame({"place": place, "column": column, "total": total[column, place]})

    # As many rows as the codebooks have numbers, whatever the number of vectors.
    rows = (units.select("units").mapInPandas(sums, "place long, column long, total long")
            .groupBy("place", "column").agg(F.sum("total").alias("total")).toPandas())
    total = np.zeros((parts * entries, width + 1), np.int64)
    total[rows["place"].to_numpy(np.int64), rows["column"].to_numpy(np.int64)] = rows["total"]
    total = total.reshape(parts, entries, width + 1)
    count = total[:, :, width:]
    return np.where(count > 0, total[:, :, :width] // np.maximum(count, 1), codebooks)


def train_codebooks(units: DataFrame, order: str, parts: int = PARTS, entries: int = ENTRIES,
                    rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks as an array of part, entry and component, starting from the first vectors in ``order``.

    ``units`` is a stored table.  All vectors must have one length, a multiple of ``parts``.
    """
    lengths = units.agg(F.min(F.size("units")), F.max(F.size("units"))).first()
    if lengths[0] != lengths[1] or (lengths[0] or 0) % parts:
        raise ValueError(f"vectors have {lengths[0]} to {lengths[1]} components; "
                         f"they need one length that is a multiple of {parts}")
    first = units.orderBy(F.col(order).asc_nulls_last(), "units").limit(entries).select("units").collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    codebooks = np.array([r.units for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        codebooks = refine(units, codebooks)
    return codebooks


def encode(units: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Turn ``units`` into ``code``, one byte per part, and ``error``, the squared distance to what it stands for."""
    @F.pandas_udf("code binary, error long")
    def codes(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        books = [NearestEntry(book) for book in codebooks]
        for batch in batches:
            found = [(index, distance.sum(axis=1)) for _, index, distance in _assigned(batch, books)]
            yield pd.DataFrame({"code": [row.tobytes() for index, _ in found for row in index.astype(np.uint8)],
                                "error": np.concatenate([np.zeros(0, np.int64), *(error for _, error in found)])})

    return (units.withColumn("__code", codes("units"))
            .withColumns({"code": F.col("__code.code"), "error": F.col("__code.error")}).drop("__code", "units"))


def compress(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
             keep: tuple[str, ...] = ()) -> tuple[DataFrame, np.ndarray]:
    """Codes and errors of all usable vectors, with ``vec_id`` and the columns ``keep``, and the codebooks.

    Vectors that are null, empty, or hold null or non-finite components have no
    row.  Repeated rows are each encoded.  Up to 256 entries fit one byte.  An
    empty table gives an empty result and empty codebooks.
    """
    units = stored(whole_vectors(vectors.select(vec_id, *keep, vector), vector).drop(vector), "units")
    codebooks = train_codebooks(units, vec_id)
    return encode(units, codebooks), codebooks
