"""A vocabulary of scored text pieces in a double-array trie, and best segmentations over it.

Text is written with the marker ``\\u2581`` for every space and one more in
front. Its best segmentation is the sequence of pieces with the highest sum of
log scores (the Viterbi path of a unigram model). A character that no piece of
its own covers costs ten less than the lowest score and is spelled in byte
pieces, or becomes the unknown piece where the vocabulary has none.

No piece goes on over the start of a marker run, so a text is a sequence of
words (marker run plus the characters up to the next one) that can be segmented
one by one. Line breaks separate words as well when no longer piece holds one.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import SparkSession

MARK = "▁"
UNKNOWN_PENALTY = 10.0
# A vocabulary is sent to every task; public ones have up to a few hundred thousand pieces.
MAX_PIECES = 2_000_000


class DoubleArrayTrie:
    """Maps strings to numbers: state s moves on character code c to ``base[s] + c`` if ``check`` there is s."""

    def __init__(self, keys: dict[str, int]):
        if len(keys) > MAX_PIECES:
            raise ValueError(f"{len(keys)} pieces are more than the {MAX_PIECES} that are sent to every task")
        # Codes from 1 in order of frequency keep the arrays dense.
        counts: dict[str, int] = {}
        for key in keys:
            for c in key:
                counts[c] = counts.get(c, 0) + 1
        self.codes = {c: i + 1 for i, c in enumerate(sorted(counts, key=lambda c: (-counts[c], c)))}
        children: list[dict[int, int]] = [{}]
        value = [-1]
        for key, number in keys.items():
            node = 0
            for c in key:
                code = self.codes[c]
                if code not in children[node]:
                    children[node][code] = len(children)
                    children.append({})
                    value.append(-1)
                node = children[node][code]
            value[node] = number
        size = 2 * len(children) + len(self.codes) + 2
        base, check, values = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        check[0], values[0] = 0, value[0]
        place, free_from, todo = {0: 0}, 1, [0]
        for node in todo:
            codes = sorted(children[node])
            if not codes:
                continue
            while check[free_from] != -1:
                free_from += 1
            offsets, at = np.array(codes, np.int64), max(0, free_from - codes[0])
            while True:
                if at + codes[-1] >= len(check):
                    more = len(check)
                    base = np.concatenate([base, np.zeros(more, np.int32)])
                    check, values = (np.concatenate([x, np.full(more, -1, np.int32)]) for x in (check, values))
                if (check[at + offsets] == -1).all():
                    break
                at += 1
            state = place.pop(node)
            base[state] = at
            for code in codes:
                child = children[node][code]
                check[at + code], values[at + code], place[child] = state, value[child], at + code
                todo.append(child)
        # Lists are faster than arrays for single lookups.
        self.base, self.check, self.values = base.tolist(), check.tolist(), values.tolist()

    def step(self, state: int, char: str) -> int:
        """The state after ``char``, or -1."""
        code = self.codes.get(char)
        if code is None:
            return -1
        at = self.base[state] + code
        return at if at < len(self.check) and self.check[at] == state else -1


@dataclass
class PieceModel:
    """Scored pieces with their trie. ``scores`` is by piece number; byte pieces are apart from the trie."""

    pieces: list[str]
    scores: list[float]
    ordinary: list[int]
    byte_ids: list[int] | None
    unknown_id: int
    trie: DoubleArrayTrie = field(init=False)

    def __post_init__(self) -> None:
        self.trie = DoubleArrayTrie({self.pieces[i]: i for i in self.ordinary})
        self.unknown_score = min((self.scores[i] for i in self.ordinary), default=0.0) - UNKNOWN_PENALTY
        if any(MARK in self.pieces[i].lstrip(MARK) for i in self.ordinary):
            raise ValueError("a piece holds a space marker after other characters; words can't be segmented alone")
        breaks = not any("\n" in self.pieces[i] and len(self.pieces[i]) > 1 for i in self.ordinary)
        self.word_pattern = re.compile(f"{MARK}+[^{MARK}\n]*|[^{MARK}\n]+|\n" if breaks else f"{MARK}+[^{MARK}]*|[^{MARK}]+")

    def words(self, text: str) -> list[str]:
        """The words of a text, which joined give the marked text; none for an empty text."""
        return self.word_pattern.findall(MARK + text.replace(" ", MARK)) if text else []

    def spelled(self, char: str) -> list[int]:
        """Numbers for a character that no piece covers."""
        return [self.byte_ids[b] for b in char.encode("utf-8", "replace")] if self.byte_ids else [self.unknown_id]

    def segment(self, word: str) -> list[int]:
        """Piece numbers of the best segmentation of one word; of equal ones, that with the longer last piece."""
        n, step, values, scores = len(word), self.trie.step, self.trie.values, self.scores
        best, came, by = [0.0] + [-np.inf] * n, [0] * (n + 1), [-1] * (n + 1)
        for start in range(n):
            so_far, state, single = best[start], 0, False
            for end in range(start, n):
                state = step(state, word[end])
                if state < 0:
                    break
                piece = values[state]
                if piece >= 0:
                    single |= end == start
                    if so_far + scores[piece] > best[end + 1]:
                        best[end + 1], came[end + 1], by[end + 1] = so_far + scores[piece], start, piece
            if not single and so_far + self.unknown_score > best[start + 1]:
                best[start + 1], came[start + 1], by[start + 1] = so_far + self.unknown_score, start, -1
        out: list[int] = []
        while n:
            out += [by[n]] if by[n] >= 0 else reversed(self.spelled(word[came[n] : n]))
            n = came[n]
        return out[::-1]

    def decoding_table(self) -> np.ndarray:
        """The bytes of every piece, by number; control pieces are silent."""
        table = np.full(len(self.pieces), b"", object)
        for i in self.ordinary:
            table[i] = self.pieces[i].replace(MARK, " ").encode()
        for octet, i in enumerate(self.byte_ids or []):
            table[i] = bytes([octet])
        if not self.byte_ids:
            table[self.unknown_id] = " \u2047 ".encode()
        return table

    def decode(self, ids: np.ndarray, table: np.ndarray | None = None) -> str:
        """The text of piece numbers: markers become spaces, byte pieces their characters."""
        out = b"".join((self.decoding_table() if table is None else table)[ids].tolist())
        return out.removeprefix(b" ").decode("utf-8", "replace")


def load_pieces(spark: SparkSession, model_path: str) -> PieceModel:
    """Read a SentencePiece model file, from any store that Spark reads, and build its trie.

    Only pieces and scores are taken; the file's scores serve as log scores
    whatever algorithm they were made for.
    """
    import sentencepiece

    if os.path.exists(model_path):
        with open(model_path, "rb") as file:
            content = file.read()
    else:
        content = bytes(spark.read.format("binaryFile").load(model_path).select("content").first()[0])
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    n = model.get_piece_size()
    special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(n)]
    octets = {int(model.id_to_piece(i)[3:5], 16): i for i in range(n) if model.is_byte(i)}
    return PieceModel(
        pieces=[model.id_to_piece(i) for i in range(n)],
        scores=[model.get_score(i) for i in range(n)],
        ordinary=[i for i in range(n) if not special[i]],
        byte_ids=[octets[b] for b in range(256)] if len(octets) == 256 else None,
        unknown_id=model.unk_id(),
    )


def default_model_path() -> str:
    """The piece model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
