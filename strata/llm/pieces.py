"""SentencePiece encoding and decoding with a forward search that shares prefixes.

A text becomes marked words: every space turns into ``▁``, one more ``▁`` goes in front, and
the text is cut before each run of marks and around line ends. The best segmentation of a
word up to some character depends only on the characters before it. So the distinct words
are sorted, which is the depth-first order of their trie, and each word goes on from the
scores of the prefix that it shares with the word before it.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.llm.shared import utf8_parts

MARK = "▁"
#: Stands for a literal ``▁`` of a text while spaces are marks; no valid text contains it.
LITERAL_MARK = "\ud800"
WORD = re.compile(f"{MARK}*[^{MARK}\n]+|{MARK}+|\n")
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 400_000
#: Encoded words by model, kept by a Python worker from one task to the next.
ENCODED: dict[tuple[str, bool], dict[str, bytes]] = {}


class PieceModel:
    """The pieces and scores of a SentencePiece model with byte fallback."""

    def __init__(self, model_file: str, unigram: bool = False):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.key = (hashlib.sha256(model.serialized_model_proto()).hexdigest(), unigram)
        self.texts = [model.id_to_piece(i) for i in ids]
        self.byte_ids = {int(self.texts[i][3:5], 16): i for i in ids if model.is_byte(i)}
        if len(self.byte_ids) < 256:
            raise ValueError("the model has no byte fallback, so texts would not survive a round trip")
        self.pieces = {self.texts[i]: (i, model.get_score(i)) for i in ids
                       if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        crossing = [p for p in self.pieces if len(WORD.findall(p)) != 1]
        if crossing:
            raise ValueError(f"pieces cross the borders of words: {crossing[:3]}")
        self.longest = max(map(len, self.pieces))
        self.unknown = min(score for _, score in self.pieces.values()) - UNKNOWN_PENALTY
        self.unigram = unigram
        self.apart: dict[int, bool] = {}

    def merge(self, text: str) -> list[str]:
        """Byte-pair merging of a short text: the best adjacent pair first, the leftmost among equals."""
        parts, pieces = list(text), self.pieces
        while True:
            top, at = None, 0
            for i in range(len(parts) - 1):
                found = pieces.get(parts[i] + parts[i + 1])
                if found is not None and (top is None or found[1] > top):
                    top, at = found[1], i
            if top is None:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def extend_merged(self, word: str, start: list[int], last: list[int], shared: int) -> None:
        """Adds the start and id of the last piece for every prefix longer than ``shared``.

        Id 0 stands for no piece: the start of the word or a character written as bytes.
        """
        pieces, apart, longest = self.pieces, self.apart, self.longest
        for end in range(shared + 1, len(word) + 1):
            at, piece = end - 1, 0
            for i in range(end - 1, end - longest - 1 if end > longest else -1, -1):
                found = pieces.get(word[i:end])
                if found is None:
                    continue
                pair = last[i] << 32 | found[0]
                fits = apart.get(pair)
                if fits is None:
                    parts = [word[start[i]:i]] if last[i] else []
                    parts.append(word[i:end])
                    fits = apart[pair] = self.merge("".join(parts)) == parts
                if fits:
                    at, piece = i, found[0]
                    break
            start.append(at)
            last.append(piece)

    def extend_scored(self, word: str, start: list[int], best: list[float], shared: int) -> None:
        """Adds the start of the last piece and the best score for every prefix longer than ``shared``."""
        pieces = self.pieces
        for end in range(shared + 1, len(word) + 1):
            top, at = (best[end - 1] + self.unknown, end - 1) if word[end - 1] not in pieces else (-float("inf"), end - 1)
            for i in range(max(0, end - self.longest), end):
                found = pieces.get(word[i:end])
                if found is not None and best[i] + found[1] > top:
                    top, at = best[i] + found[1], i
            best.append(top)
            start.append(at)

    def raw_bytes(self) -> list[bytes]:
        """The bytes that each piece stands for; none for control pieces."""
        out = [b""] * len(self.texts)
        for text, (i, _) in self.pieces.items():
            out[i] = text.replace(MARK, " ").encode()
        for value, i in self.byte_ids.items():
            out[i] = bytes([value])
        return out

    def encode_words(self, words: list[str]) -> Iterator[tuple[str, list[int]]]:
        """The ids of each distinct word, in sorted order."""
        state, start, before = [0], [0], ""
        if len(self.apart) > CACHED_WORDS:
            self.apart.clear()
        extend = self.extend_scored if self.unigram else self.extend_merged
        for word in sorted(words):
            shared = len(os.path.commonprefix((word, before)))
            del state[shared + 1:], start[shared + 1:]
            extend(word, start, state, shared)
            before, end, ids = word, len(word), []
            while end:
                at = start[end]
                found = self.pieces.get(word[at:end])
                if found is not None:
                    ids.append(found[0])
                else:
                    raw = MARK if word[at] == LITERAL_MARK else word[at]
                    ids += [self.byte_ids[b] for b in reversed(raw.encode())]
                end = at
            yield word, ids[::-1]


def marked_words(text: str) -> list[str]:
    return WORD.findall(MARK + text.replace(MARK, LITERAL_MARK).replace(" ", MARK)) if text else []


def encode(text: Column, model: PieceModel) -> Column:
    """The piece ids of a text: null for null, no ids for an empty text.

    A literal ``▁`` is written as bytes, so that decoding returns exactly the same text.
    """
    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = ENCODED.setdefault(model.key, {})
        for batch in batches:
            sizes, found = [np.zeros(1, np.int64)], []
            for _, offsets, data in utf8_parts(batch, 1 << 20):
                raw = data.tobytes()
                texts = [marked_words(raw[a:b].decode()) for a, b in zip(offsets[:-1], offsets[1:])]
                if len(known) > CACHED_WORDS:
                    known.clear()
                new = set().union(*texts) - known.keys()
                for word, out in model.encode_words(list(new)):
                    known[word] = np.array(out, np.int32).tobytes()
                joined = [b"".join(map(known.__getitem__, words)) for words in texts]
                sizes.append(np.array([len(x) // 4 for x in joined], np.int64))
                found.append(np.frombuffer(b"".join(joined), np.int32))
            ends = np.cumsum(np.concatenate(sizes)).astype(np.int32)
            values = pa.array(np.concatenate(found) if found else np.zeros(0, np.int32))
            yield pa.ListArray.from_arrays(pa.array(ends), values, mask=batch.is_null())
    return ids(text)


def decode(ids: Column, model: PieceModel) -> Column:
    """The text of piece ids. Bytes that form no valid character become U+FFFD."""
    raw = model.raw_bytes()

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ends = batch.offsets.to_numpy() - batch.offsets[0].as_py()
            values = batch.flatten().to_numpy(zero_copy_only=False) if len(batch) else []
            known = batch.is_valid().to_pylist()
            yield pa.array([b"".join([raw[i] for i in values[a:b].tolist()])[1:].decode(errors="replace") if ok else None
                            for a, b, ok in zip(ends[:-1], ends[1:], known)], pa.string())
    return text(ids)
