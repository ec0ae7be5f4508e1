"""Whole texts to token ids with a public tokenizer file, at a fraction of the usual cost.

A byte-pair tokenizer never merges across a single space between two visible characters, so a
text's ids are the ids of its space-delimited chunks, one after the other. Each process encodes a
chunk once and then looks it up, which pays off because words repeat.

Many chunks are new all the same. If the tokenizer is byte-level and the chunk is of common letters,
digits and signs, it is cut here as the tokenizer would cut it, and only the merging is left to the
tokenizer's model, which is a third of the cost of a whole call.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quoteflow.llm.common import kept

#: Set between chunks that are encoded in one go. Its last id comes from no other character.
MARK = "\x01"
CHUNKS_PER_CALL = 2000

TWO_SPACES = re.compile(r"\s\s")

#: Latin and Cyrillic letters, which every version of Unicode has as letters.
_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u02af\u0400-\u0481\u048a-\u0527"
_SIGNS = r"!-/:-@\[-`{-~"
COMMON = re.compile(f"[\n0-9{_LETTERS}{_SIGNS}]+")
#: What a byte-level tokenizer encodes on its own, in texts of common characters.
PIECE = re.compile(f"'(?:[stmd]|re|ve|ll)| ?[{_LETTERS}]+| ?[0-9]+| ?[{_SIGNS}]+|\n")


def byte_characters() -> str:
    """The character by which byte-level vocabularies write each of the 256 bytes."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return "".join(chr(b if b in visible else next(others)) for b in range(256))


BYTE_CHARACTERS = byte_characters()


def cuts_evenly(text: str) -> bool:
    """Whether single spaces are all that is between chunks: no white space at an end or in a run."""
    return text == text.strip() and not TWO_SPACES.search(text)


def tokenizer_text(file_name: str, folder: str | None = None) -> str:
    """The tokenizer's JSON, read where the job starts, so that executors need no such file.

    ``folder`` defaults to the one that the TOKENIZER_DIR environment variable names.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), encoding="utf-8") as f:
        return f.read()


class ChunkEncoder:
    """Encodes texts to little-endian unsigned ids of ``width`` bytes each.

    The first ``max_cached`` chunks are remembered, which includes the frequent ones. Later ones
    are never stored beyond a call.
    """

    def __init__(self, tokenizer_json: str, max_cached: int = 600_000):
        from tokenizers import Tokenizer, models, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self.width = 2 if self._tokenizer.get_vocab_size() <= 1 << 16 else 4
        self._code = "H" if self.width == 2 else "I"
        self._max_cached = max_cached
        self._inner: dict[str, bytes] = {}
        self._mark = self._tokenizer.encode(f" {MARK}", add_special_tokens=False).ids
        cut = self._tokenizer.pre_tokenizer
        self._byte_level = (
            isinstance(cut, pre_tokenizers.ByteLevel) and cut.use_regex and not cut.add_prefix_space
            and isinstance(self._tokenizer.model, models.BPE) and self._tokenizer.normalizer is None
        )
        self._added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array(self._code, e.ids).tobytes() for e in found]

    def _learn_common(self, chunks: set[str], into: dict[str, bytes]) -> set[str]:
        """Encode those new chunks that are of common characters only; returns the others."""
        text = " ".join(chunks)
        added = [t for t in self._added if t in text]
        common = [c for c in chunks if COMMON.fullmatch(c) and not (added and any(t in c for t in added))]
        inner, merged, pieces = self._inner, self._tokenizer.model.tokenize, {}

        def ids_of(piece: str) -> bytes:
            written = codecs.charmap_decode(piece.encode(), "strict", BYTE_CHARACTERS)[0]
            return array(self._code, [t.id for t in merged(written)]).tobytes()

        for chunk in common:
            first, *rest = PIECE.findall(f" {chunk}")
            if not rest:
                into[chunk] = pieces.get(first) or ids_of(first)
                continue
            ids = pieces.get(first) or inner.get(first[1:])
            if not ids:
                ids = pieces[first] = ids_of(first)
            for piece in rest:
                if piece not in pieces:
                    pieces[piece] = ids_of(piece)
                ids += pieces[piece]
            into[chunk] = ids
        return chunks.difference(common)

    def _learn(self, chunks: set[str], into: dict[str, bytes]) -> None:
        """Encode new chunks, many to a call: a call costs ten times as much as a chunk."""
        if self._byte_level:
            chunks = self._learn_common(chunks, into)
        alone = [c for c in chunks if MARK in c]
        into.update(zip(alone, self._encode([f" {c}" for c in alone]), strict=True))
        plain = list(chunks.difference(alone))
        groups = [plain[i : i + CHUNKS_PER_CALL] for i in range(0, len(plain), CHUNKS_PER_CALL)]
        joined = ["".join(f" {c} {MARK}" for c in group) for group in groups]
        for group, ids in zip(groups, self._encode(joined), strict=True):
            ids = np.frombuffer(ids, dtype=f"<u{self.width}")
            ends = np.flatnonzero(ids == self._mark[-1]) + 1
            starts = [0, *ends[:-1].tolist()]
            ends = (ends - len(self._mark)).tolist()
            data, w = ids.tobytes(), self.width
            into.update(
                (c, data[a * w : b * w]) for c, a, b in zip(group, starts, ends, strict=True)
            )

    def id_bytes(self, token_id: int) -> bytes:
        return token_id.to_bytes(self.width, "little")

    def decode(self, ids: list[int]) -> str:
        return self._tokenizer.decode(ids, skip_special_tokens=False)

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text; a null text has none."""
        texts = list(texts)
        even = [i for i, t in enumerate(texts) if t and cuts_evenly(t)]
        found = dict(zip(even, self._encode_even([texts[i] for i in even]), strict=True)) if even else {}
        whole = [i for i, t in enumerate(texts) if t and i not in found]
        found.update(zip(whole, self._encode([texts[i] for i in whole]), strict=True))
        return [found.get(i, b"") for i in range(len(texts))]

    def _encode_even(self, texts: list[str]) -> list[bytes]:
        """The ids of texts that can be cut at every space: each different chunk is looked up once."""
        inner = self._inner
        learnt = {} if len(inner) >= self._max_cached else inner
        cut = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        ends = cut.offsets.to_numpy()
        coded = cut.values.dictionary_encode()
        chunks, at = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        ids = list(map(inner.get, chunks))
        missing = [i for i, known in enumerate(ids) if known is None]
        self._learn({chunks[i] for i in missing}, learnt)
        for i in missing:
            ids[i] = learnt[chunks[i]]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // self.width
        starts, sizes_there = (np.cumsum(sizes) - sizes)[at], sizes[at]
        # A text's first chunk has no space before it, so it is encoded apart.
        sizes_there[ends[:-1]] = 0
        after = np.cumsum(sizes_there)
        places = np.repeat(starts - after + sizes_there, sizes_there) + np.arange(after[-1])
        data = np.frombuffer(b"".join(ids), f"<u{self.width}")[places].tobytes()
        bounds = (np.concatenate([[0], after])[ends] * self.width).tolist()
        first = self._encode([t.split(" ", 1)[0] for t in texts])
        return [f + data[a:b] for f, a, b in zip(first, bounds, bounds[1:], strict=False)]


def encoder(tokenizer_json: str) -> ChunkEncoder:
    """This process's encoder for the tokenizer, made on first use and kept between tasks."""
    return kept("tokenizer", tokenizer_json, lambda: ChunkEncoder(tokenizer_json))
