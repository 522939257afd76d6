"""Token counts of documents under a unigram vocabulary.

A word's token count is that of its most probable split into vocabulary pieces.
Words are kept in a trie: the best score of each prefix is computed once, when
its node is made, and every word that begins with the prefix builds on it. The
node at which a word ends holds its token count.
"""

from __future__ import annotations

import base64
import math
import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A full trie starts anew; this bounds the memory of a task, not the words counted.
MAX_NODES = 1_000_000
MAX_WORDS = 500_000
# Longer words, such as encoded files, hardly ever come again: they are counted without being kept.
MAX_KEPT_BYTES = 1_000


def read_pieces(path: str) -> dict[bytes, float]:
    """Log-probabilities of the pieces in a file of base64 pieces with ranks.

    The file lists pieces by falling usefulness and gives no probabilities, so
    these follow Zipf's law: a piece is as probable as one over its rank plus one.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    total = math.log(sum(1 / (rank + 1) for rank in ranks.values()))
    return {piece: -math.log(rank + 1) - total for piece, rank in ranks.items()}


class TokenTrie(dict):
    """Token counts by word; a word asked for the first time is inserted in the trie.

    ``pieces`` must hold every single byte, so that each word can be split. Of
    equally probable splits the one whose last piece is longest counts.
    """

    def __init__(self, pieces: dict[bytes, float]) -> None:
        super().__init__()
        self.pieces = pieces
        self.longest = max(map(len, pieces))
        self._start()

    def _start(self) -> None:
        self.clear()
        self.next: dict[int, int] = {}
        self.best, self.count = [0.0], [0]

    def __missing__(self, word: bytes) -> int:
        if len(word) > MAX_KEPT_BYTES:
            return self._count_once(word)
        if len(self.best) >= MAX_NODES or len(self) >= MAX_WORDS:
            self._start()
        path, node = [0], 0
        for end, byte in enumerate(word, 1):
            edge = node << 8 | byte
            node = self.next.get(edge, 0)
            if not node:
                node = self.next[edge] = len(self.best)
                self._score(word, end, path)
            path.append(node)
        self[word] = self.count[node]
        return self.count[node]

    def _score(self, word: bytes, end: int, path: list[int]) -> None:
        """Best score and its token count for the prefix that ends at ``end``."""
        best, count = -math.inf, 0
        for begin in range(max(0, end - self.longest), end):
            score = self.pieces.get(word[begin:end])
            if score is not None and self.best[path[begin]] + score > best:
                best, count = self.best[path[begin]] + score, self.count[path[begin]] + 1
        self.best.append(best)
        self.count.append(count)

    def _count_once(self, word: bytes) -> int:
        """Token count of ``word`` from the scores of its latest prefixes only."""
        latest = deque([(0.0, 0)], maxlen=self.longest)
        for end in range(1, len(word) + 1):
            best, count = -math.inf, 0
            for begin, (before, n) in enumerate(latest, end - len(latest)):
                score = self.pieces.get(word[begin:end])
                if score is not None and before + score > best:
                    best, count = before + score, n + 1
            latest.append((best, count))
        return latest[-1][1]


_tries: dict[str, TokenTrie] = {}


def _trie_of(path: str) -> TokenTrie:
    if path not in _tries:
        _tries[path] = TokenTrie(read_pieces(path))
    return _tries[path]


def count_tokens(docs: DataFrame, pieces_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_words, n_tokens)`` for every row of ``docs``.

    Words are split at ASCII white space and each is counted with one space
    before it, as it stands in running text. Null, empty and blank texts have no
    words and no tokens. Each task keeps its own trie; nothing is shuffled.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = _trie_of(pieces_path)
        for part in parts:
            words, tokens = [], []
            for text in part.column("text"):
                found = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
                words.append(len(found))
                tokens.append(sum(trie[b" " + word] for word in found))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(np.array(words, np.int64)), pa.array(np.array(tokens, np.int64))],
                ["id", "n_words", "n_tokens"])

    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    return texts.mapInArrow(batches, f"id {kind}, n_words bigint, n_tokens bigint").withColumnRenamed("id", id_col)


def default_pieces() -> str:
    """The byte-level vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
