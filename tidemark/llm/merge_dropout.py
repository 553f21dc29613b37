"""SentencePiece BPE encoding with seeded merge-dropout, and lossless decoding.

Each word merges its best-ranked neighbouring pieces until none is left, as
the model does, but a keyed hash of seed, document, word and place skips some
of the candidate merges.  The same seed gives the same tokens again; another
seed, or the same word at another place, gives other pieces of the same text.  Words are processed together: one step merges one pair in every word
that still has a candidate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# Stands for the model's space mark where a text has that character itself.  It
# cannot occur in valid text, and becomes the character's bytes.
OWN_MARK = "\ud800"
# Texts are encoded together until they reach this many characters.
GROUP_CHARS = 1 << 17
# The agenda's numbers hold a rank and, in the lowest bits, a place.
PLACE_BITS = 32
NONE = np.int64(1) << 28
# How a character that the model lacks is marked before it becomes bytes.
CHARACTER = np.int64(1) << 24


class PairTable:
    """Finds the numbers of many keys at once; each key lies in one of a few hashed slots."""

    BITS = 20

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys = np.full(1 << self.BITS, -1)
        self.values = np.full(1 << self.BITS, NONE)
        self.factors: list[np.uint64] = []
        while len(keys):
            factor = np.uint64(xxhash.xxh64_intdigest(b"slots", len(self.factors)) | 1)
            slots = self._slots(keys, factor)
            free, first = np.unique(slots, return_index=True)
            first = first[self.keys[free] == -1]
            self.keys[slots[first]], self.values[slots[first]] = keys[first], values[first]
            self.factors.append(factor)
            keys, values = np.delete(keys, first), np.delete(values, first)

    def _slots(self, keys: np.ndarray, factor: np.uint64) -> np.ndarray:
        return ((keys.view(np.uint64) * factor) >> np.uint64(64 - self.BITS)).view(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The keys' values, NONE for those not in the table."""
        out = np.full(len(keys), NONE)
        for factor in self.factors:
            slots = self._slots(keys, factor)
            found = np.flatnonzero(self.keys[slots] == keys)
            out[found] = self.values[slots[found]]
        return out


class MergeDropout:
    """Encoder and decoder for one model; pieces are numbered by rank while merging."""

    def __init__(self, model: bytes, dropout: float, seed: int):
        self.sp = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.seed, self.skipped_below = seed, np.uint64(min(dropout, 1.0) * (2**64 - 2**12))
        plain = [i for i in range(sp.get_piece_size())
                 if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        plain.sort(key=lambda i: (-sp.get_score(i), i))
        self.ids = np.array(plain, np.int64)
        pieces = [sp.id_to_piece(i) for i in plain]
        rank = {piece: i for i, piece in enumerate(pieces)}
        self.count = len(pieces)
        pairs = [(rank[p[:k]] * self.count + rank[p[k:]], i) for p, i in rank.items()
                 for k in range(1, len(p)) if p[:k] in rank and p[k:] in rank]
        self.pairs = PairTable(np.array([key for key, _ in pairs], np.int64),
                               np.array([i for _, i in pairs], np.int64))
        self.of_char = np.arange(0x110000, dtype=np.int64) + CHARACTER
        for piece, i in rank.items():
            if len(piece) == 1:
                self.of_char[ord(piece)] = i
        self.byte_ids = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int64)
        self.joins_words = any(SPACE in p.lstrip(SPACE) for p in pieces)

    def _ranks(self, left: np.ndarray, right: np.ndarray, keys: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The rank of the piece that each pair would give; NONE if there is none or it is skipped."""
        # Characters that the model lacks give keys beyond those of all pairs.
        merged = self.pairs.find(left * self.count + right)
        if self.skipped_below:
            i = np.flatnonzero(merged != NONE)
            mixed = keys[i] ^ (merged[i].view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                               + at[i].view(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
            merged[i[mixed < self.skipped_below]] = NONE
        return merged

    def _merge(self, words: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All words' symbols after merging, and how many each word has.

        Symbols stay at their places and are linked to their neighbours.  The
        agenda has the rank and the place of each candidate; that of a word
        without candidates is dropped when enough others are.
        """
        symbol = self.of_char[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(sizes) - sizes
        after, before = np.arange(1, len(symbol) + 1), np.arange(-1, len(symbol) - 1)
        after[starts + sizes - 1] = before[starts] = -1
        alive = np.ones(len(symbol), bool)
        i = np.flatnonzero(after >= 0)
        agenda = np.full(len(symbol), NONE << PLACE_BITS)
        places = np.arange(len(symbol)) - np.repeat(starts, sizes)
        agenda[i] = (self._ranks(symbol[i], symbol[i + 1], np.repeat(keys, sizes)[i], places[i]) << PLACE_BITS) + i
        first, length, moved = starts, sizes, np.zeros(len(words), np.int64)
        while len(first):
            best = np.minimum.reduceat(agenda, first - moved)
            live = best < NONE << PLACE_BITS
            if live.sum() < 0.8 * len(live):
                agenda = agenda[np.repeat(live, length)]
                first, length, keys, best = first[live], length[live], keys[live], best[live]
                moved = first - (np.cumsum(length) - length)
                live = slice(None)
            best, at, key, shift = best[live], first[live], keys[live], moved[live]
            i = best & ((1 << PLACE_BITS) - 1)
            j, h = after[i], before[i]
            k = after[j]
            symbol[i], after[i], alive[j] = best >> PLACE_BITS, k, False
            agenda[i - shift] = agenda[j - shift] = NONE << PLACE_BITS
            right, left = np.flatnonzero(k >= 0), np.flatnonzero(h >= 0)
            before[k[right]] = i[right]
            for side, a, b in ((right, i[right], k[right]), (left, h[left], i[left])):
                ranks = self._ranks(symbol[a], symbol[b], key[side], a - at[side])
                agenda[a - shift[side]] = (ranks << PLACE_BITS) + a
        return symbol[alive], np.add.reduceat(alive, starts, dtype=np.int64)

    def _words(self, text: str) -> list[str]:
        """The text's words, each led by its spaces as the model writes them; no piece spans two."""
        marked = (" " + text).replace(SPACE, OWN_MARK).replace(" ", SPACE)
        if self.joins_words:
            return [marked]
        parts = marked.split(SPACE)[1:]
        if "" not in parts:
            return [SPACE + p for p in parts]
        out, spaces = [], ""
        for part in parts:
            spaces += SPACE
            if part:
                out.append(spaces + part)
                spaces = ""
        return [*out, spaces] if spaces else out

    def encode_group(self, texts: list[str], names: list[str]) -> list[np.ndarray]:
        """Token ids of each text; ``names`` tell documents apart for the dropout."""
        words: list[str] = []
        keys, counts = [], []
        for text, name in zip(texts, names, strict=True):
            found = self._words(text) if text else []
            words.extend(found)
            counts.append(len(found))
            keys.append(xxhash.xxh64_intdigest(name.encode("utf-8", "surrogatepass"), self.seed))
        if not words:
            return [np.zeros(0, np.int64) for _ in texts]
        # Each occurrence of a word is known by its document and its place there, and has its own draws.
        ends = np.cumsum(counts)
        places = np.arange(len(words)) - np.repeat(ends - counts, counts)
        word_keys = (np.repeat(np.array(keys, np.uint64), counts)
                     + places.view(np.uint64) * np.uint64(0xA0761D6478BD642F))
        symbols, sizes = self._merge(words, word_keys)
        upto = np.concatenate([[0], np.cumsum(sizes)])[ends]
        return [self._to_ids(part) for part in np.split(symbols, upto[:-1])]

    def _to_ids(self, symbols: np.ndarray) -> np.ndarray:
        foreign = symbols >= CHARACTER
        if not foreign.any():
            return self.ids[symbols]
        parts, last = [], 0
        for i in np.flatnonzero(foreign):
            char = chr(int(symbols[i] - CHARACTER)).replace(OWN_MARK, SPACE)
            parts += [self.ids[symbols[last:i]],
                      self.byte_ids[np.frombuffer(char.encode("utf-8", "surrogatepass"), np.uint8)]]
            last = i + 1
        return np.concatenate([*parts, self.ids[symbols[last:]]])

    def decode(self, ids: np.ndarray) -> str:
        return self.sp.decode(np.asarray(ids).tolist())


def encode_with_dropout(docs: DataFrame, model: bytes, dropout: float = 0.1, seed: int = 0,
                        doc_id: str = "doc_id", text: str = "text", copy: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``tokens`` and ``n_tokens`` per row, and ``lossless``.

    ``lossless`` says whether the tokens decode to the text again, which is
    checked for every document.  A null text counts as an empty one; both have
    no tokens.  Repeated rows get equal tokens unless the column ``copy`` numbers
    them.
    """
    kind = docs.select(doc_id).dtypes[0][1]
    name = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    if copy:
        name = F.concat_ws("\n", name, F.col(copy).cast("string"))
    given = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"),
                        name.alias("name"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = MergeDropout(model, dropout, seed)
        for batch in batches:
            group = batch["text"].str.len().cumsum() // GROUP_CHARS
            for _, part in batch.groupby(group, sort=False):
                texts = part["text"].tolist()
                tokens = coder.encode_group(texts, part["name"].tolist())
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].to_numpy(object), "tokens": [t.astype(np.int32) for t in tokens],
                    "n_tokens": [len(t) for t in tokens],
                    "lossless": [coder.decode(t) == x for t, x in zip(tokens, texts, strict=True)]})

    return given.mapInPandas(encode, f"doc_id {kind}, tokens array<int>, n_tokens long, lossless boolean")
