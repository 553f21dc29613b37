"""Byte-level BPE encoding of whole texts, with repeated words encoded once.

The tokenizer first cuts a text into words, numbers, groups of marks and white
space, and no token spans two of these pieces.  Here whole arrays of texts are
cut in the same way, and each task keeps the codes of pieces that it has seen.
The tokenizer encodes new pieces many at a time, as one text, and the tokens are
dealt out by their lengths in bytes.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit, Sequence

# Pieces remembered by a task before it starts afresh, which bounds its memory,
# and the longest one remembered, in bytes.
REMEMBERED = 1_200_000
LONGEST = 64
# New pieces are encoded as texts of so many pieces; longer ones take more time per piece.
PIECES = 50
# Texts are encoded together up to so many characters.
TOGETHER = 1 << 20

# Kinds of characters; EDGE stands between two texts.
LETTER, NUMBER, MARK, SPACE, EDGE = range(1, 6)


class ChunkEncoder:
    """Encodes texts to token ids; ``token_bytes`` has the number of bytes that each id stands for."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.codes: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():
            self.token_bytes[number] = len(token)
        # Texts with such strings, and all texts of tokenizers that cut in another way, are encoded whole.
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        cut = self.tokenizer.pre_tokenizer
        self.cuts = (isinstance(cut, ByteLevel) and cut.use_regex and not cut.add_prefix_space
                     and self.tokenizer.normalizer is None)
        self.by_line = Tokenizer(self.tokenizer.model)
        self.by_line.pre_tokenizer = Sequence([CharDelimiterSplit("\n"),
                                               ByteLevel(add_prefix_space=False, use_regex=False)])
        self.kinds = np.zeros(0x110000, np.uint8)

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(code.ids, "<u4").tobytes()
                for code in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _codes(self, texts: list[str]) -> list[np.ndarray]:
        """The codes of texts that have one piece in each line, without the line breaks."""
        return [np.array(code.ids, "<u4") for code in self.by_line.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: list[str]) -> list[bytes]:
        """Encode new pieces, and remember all but the longest."""
        # Pieces with a line break of their own are white space, and few.
        broken = [i for i, piece in enumerate(pieces) if "\n" in piece]
        joined = pieces.copy()
        for i in broken:
            joined[i] = ""
        groups = [joined[i:i + PIECES] for i in range(0, len(joined), PIECES)]
        ids = np.concatenate([np.zeros(0, "<u4"), *self._codes(["\n".join(group) for group in groups])])
        sizes = pc.binary_length(pa.array(joined, pa.large_string())).to_numpy()
        ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum(sizes), "right")
        offsets = np.append(0, 4 * ends)
        found = pa.Array.from_buffers(pa.large_binary(), len(joined), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
        codes = found.to_numpy(zero_copy_only=False).tolist()
        for i, code in zip(broken, self._whole([pieces[i] for i in broken]), strict=True):
            codes[i] = code
        self.codes.update(zip(pieces, codes, strict=True))
        for i in np.flatnonzero(sizes > LONGEST).tolist():
            del self.codes[pieces[i]]
        return codes

    def _kind(self, character: str) -> int:
        """The tokenizer's own view of a character: it is of the kind of the sign that it is not cut from."""
        for kind, sign in ((LETTER, "a"), (NUMBER, "1"), (MARK, "!")):
            if len(self.tokenizer.pre_tokenizer.pre_tokenize_str(sign + character)) == 1:
                return kind
        return SPACE

    def _pieces(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """All texts' pieces one after the other, with one more after each text, and where those stand."""
        content = "\n".join([*texts, ""])
        points = np.frombuffer(content.encode("utf-32-le"), "<u4")
        kinds = self.kinds[points]
        if not kinds.all():
            for point in np.unique(points[kinds == 0]).tolist():
                self.kinds[point] = self._kind(chr(point))
            kinds = self.kinds[points]
        edges = np.cumsum([len(text) + 1 for text in texts]) - 1
        kinds[edges] = EDGE
        sign = kinds < SPACE
        first = np.ones(len(points) + 1, bool)
        # A piece has characters of one kind, and may have a single space before them.
        first[1:-1] = (kinds[1:] != kinds[:-1]) & ~(sign[1:] & (points[:-1] == ord(" ")))
        # The last white space before a sign is cut from the white space before it.
        first[:-2] |= (kinds[:-1] == SPACE) & sign[1:]
        first[edges] = True
        # English endings such as 's and 'll are pieces, whatever letters follow.
        at = np.flatnonzero(first[:-1] & (points == ord("'")))
        one, two = points[at + 1], points[np.minimum(at + 2, len(points) - 1)]
        short = np.isin(one, [*map(ord, "stmd")])
        long = np.isin(one, [*map(ord, "rv")]) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        first[at[short | long] + 1] = False
        first[at[short] + 2] = True
        first[at[long] + 3] = True

        starts = np.flatnonzero(first)
        data = content.encode()
        offsets = starts
        if len(data) > len(points):
            lead = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
            offsets = np.append(lead, len(data))[starts]
        pieces = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(offsets), pa.py_buffer(data))
        return pieces, np.searchsorted(starts, edges)

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        if not texts:
            return
        apart = [i for i, text in enumerate(texts) if not self.cuts or any(token in text for token in self.added)]
        whole = dict(zip(apart, self._whole([texts[i] for i in apart]), strict=True))
        pieces, edges = self._pieces(["" if i in whole else text for i, text in enumerate(texts)] if whole else texts)
        coded = pieces.dictionary_encode()
        if len(self.codes) > REMEMBERED:
            self.codes.clear()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = [*map(self.codes.get, distinct)]
        new = [i for i, code in enumerate(known) if code is None]
        for i, code in zip(new, self._learn([distinct[i] for i in new]), strict=True):
            known[i] = code
        codes = pa.array([*known, b""], pa.large_binary())
        which = coded.indices.to_numpy().copy()
        which[edges] = len(distinct)
        joined = codes.take(pa.array(which))
        ends = np.frombuffer(joined.buffers()[1], np.int64)[edges].tolist()
        packed = memoryview(joined.buffers()[2])
        for i, (a, b) in enumerate(zip([0, *ends], ends, strict=False)):
            yield whole[i] if i in whole else bytes(packed[a:b])

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Token ids of each whole text as little-endian unsigned 32-bit numbers."""
        held, size = [], 0
        for text in texts:
            held.append(text)
            size += len(text)
            if size > TOGETHER:
                yield from self._encode(held)
                held, size = [], 0
        yield from self._encode(held)

    def ids(self, text: str) -> bytes:
        return next(self.encode([text]))
