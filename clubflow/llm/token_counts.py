"""Token counts of documents without encoding them.

The distinct words of a batch of documents form a trie. The unigram forward
scores (best score and number of pieces up to a position) depend only on the
characters before it, so they are computed once per trie node, however many
words go through it. Words are visited in sorted order, which walks the trie
depth first: the scores of the prefix shared with the word before are kept, the
rest are new. A document's count is the sum of its words' terminal counts.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubflow.llm.common import shipped
from clubflow.llm.piece_encoding import REMEMBERED_WORDS
from clubflow.llm.pieces import PieceModel

# Documents whose words share one trie.
DOCS_PER_TRIE = 2_000


def terminal_counts(words: Iterable[str], model: PieceModel) -> dict[str, int]:
    """Number of pieces in the best segmentation of each word."""
    step, values, scores = model.trie.step, model.trie.values, model.scores
    # Per position on the path from the root: best score, its number of pieces, and the piece-trie
    # states (start, state) of pieces that may go on.
    best, count, open_at = [0.0], [0], [[]]
    out, last = {}, ""
    for word in sorted(words):
        depth = len(commonprefix((last, word)))
        del best[depth + 1 :], count[depth + 1 :], open_at[depth + 1 :]
        for at in range(depth, len(word)):
            char, top, pieces, going, single = word[at], -float("inf"), 0, [], False
            for start, state in [*open_at[at], (at, 0)]:
                state = step(state, char)
                if state < 0:
                    continue
                going.append((start, state))
                piece = values[state]
                if piece >= 0:
                    single |= start == at
                    if best[start] + scores[piece] > top:
                        top, pieces = best[start] + scores[piece], count[start] + 1
            if not single and best[at] + model.unknown_score > top:
                top, pieces = best[at] + model.unknown_score, count[at] + len(model.spelled(char))
            best.append(top)
            count.append(pieces)
            open_at.append(going)
        out[word], last = count[len(word)], word
    return out


def count_tokens(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``n_words`` for every row of ``docs`` (``doc_id``, ``text``).

    NULL and empty texts have no tokens. Words are runs of spaces with the
    characters that follow, as the piece model cuts them. Rows are independent;
    other columns are ignored.
    """
    shared = shipped(docs.sparkSession, model)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, known = pickle.loads(shared.value), {}
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_PER_TRIE):
                part = batch.slice(at, DOCS_PER_TRIE)
                new = {w for text in part.column(1) for w in pieces.words(text.as_py() or "") if w not in known}
                if len(known) + len(new) > REMEMBERED_WORDS:
                    known = {}
                    new = {w for text in part.column(1) for w in pieces.words(text.as_py() or "")}
                known |= terminal_counts(new, pieces)
                cut = [pieces.words(text.as_py() or "") for text in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([sum(map(known.__getitem__, words)) for words in cut], pa.int64()),
                        pa.array(map(len, cut), pa.int64()),
                    ],
                    ["doc_id", "n_tokens", "n_words"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        per_batch, "doc_id long, n_tokens long, n_words long"
    )
