"""Count word pieces of texts without building them.

Pieces are found greedily: from a word's start, the longest piece of the vocabulary, then the longest
from where it ended. A trie over the vocabulary with failure links does this in one pass over the
word. Where no longer match exists, the link leads to the rest that is still open, and a count stored
with it says how many pieces were completed on the way.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hourglass.llm.words import split_words
from hourglass.sources.tables import table_path

VOCABULARY_FILE = "word_bpe_49k.json"
#: How the vocabulary marks the last piece of a word, and the symbol that stands for it in the trie.
WORD_END = "</w>"
_END = 256
_SYMBOLS = 257


class Automaton(NamedTuple):
    edges: np.ndarray   #: sorted node * 257 + symbol
    targets: np.ndarray
    fail: np.ndarray    #: per node: the node of what is still open; -1 if the word can't be split
    popped: np.ndarray  #: per node: pieces completed on the way there


@lru_cache(maxsize=1)
def byte_letters() -> dict[str, int]:
    """The printable letters that byte-level vocabularies write for bytes."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def read_vocabulary(path: str) -> list[tuple[int, ...]]:
    """Pieces as byte sequences; the last piece of a word ends with a symbol of its own."""
    letters = byte_letters()
    with open(path, encoding="utf-8") as file:
        names = json.load(file)["model"]["vocab"]
    pieces = []
    for name in names:
        stem = name.removesuffix(WORD_END)
        if all(x in letters for x in stem):
            pieces.append((*(letters[x] for x in stem), *([_END] if stem != name else [])))
    return pieces


def build_automaton(pieces: list[tuple[int, ...]]) -> Automaton:
    children: list[dict[int, int]] = [{}]
    final = [False]
    for piece in pieces:
        node = 0
        for symbol in piece:
            if symbol not in children[node]:
                children[node][symbol] = len(children)
                children.append({})
                final.append(False)
            node = children[node][symbol]
        final[node] = True
    fail, popped = [-1] * len(children), [0] * len(children)
    level = [0]
    while level:
        below = []
        for parent in level:
            for symbol, node in children[parent].items():
                below.append(node)
                if final[node]:
                    fail[node], popped[node] = 0, 1
                    continue
                back, count = fail[parent], popped[parent]
                while back >= 0 and symbol not in children[back]:
                    count += popped[back]
                    back = fail[back]
                if back >= 0:
                    fail[node], popped[node] = children[back][symbol], count
        level = below
    edges = sorted((node * _SYMBOLS + symbol, to) for node, c in enumerate(children) for symbol, to in c.items())
    return Automaton(*np.array(edges, np.int64).reshape(-1, 2).T.copy(), np.array(fail), np.array(popped))


def count_pieces(data: np.ndarray, start: np.ndarray, end: np.ndarray, automaton: Automaton) -> np.ndarray:
    """Pieces of each word, all words in step; a word that can't be split counts as one."""
    node, count = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
    size = end - start
    by = np.argsort(-size, kind="stable")
    longest = int(size.max()) if len(size) else -1
    live = np.searchsorted(-size[by], -np.arange(longest + 1), side="right")
    for k in range(longest + 1):
        word = by[: live[k]]
        word = word[node[word] >= 0]
        last = size[word] == k
        symbol = np.full(len(word), _END)
        symbol[~last] = data[start[word[~last]] + k]
        while len(word):
            edge = node[word] * _SYMBOLS + symbol
            at = np.minimum(np.searchsorted(automaton.edges, edge), len(automaton.edges) - 1)
            found = automaton.edges[at] == edge
            node[word[found]] = automaton.targets[at[found]]
            word, symbol = word[~found], symbol[~found]
            count[word] += automaton.popped[node[word]]
            node[word] = automaton.fail[node[word]]
            good = node[word] >= 0
            word, symbol = word[good], symbol[good]
    open_ = np.flatnonzero(node > 0)
    while len(open_):
        count[open_] += automaton.popped[node[open_]]
        node[open_] = automaton.fail[node[open_]]
        open_ = open_[node[open_] > 0]
    count[node < 0] = 1
    return count


def count_tokens(documents: DataFrame, automaton: Automaton) -> DataFrame:
    """All columns of ``documents`` with n_words and n_tokens, the greedy pieces of their words.

    Words stand between white space, with A-Z lower-cased. Null and empty texts have none. Columns of
    the input with these names are replaced.
    """
    documents = documents.drop("n_words", "n_tokens")
    lower = np.arange(256, dtype=np.uint8)
    lower[0x41:0x5B] += 0x20

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column("text"), lower=True):
                _, one, which = np.unique(words.hash, return_index=True, return_inverse=True)
                pieces = count_pieces(lower[words.data], words.start[one], words.end[one], automaton)[which]
                part = batch.slice(words.first_row, words.n_rows)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(np.bincount(words.row, minlength=words.n_rows)),
                     pa.array(np.bincount(words.row, pieces, words.n_rows).astype(np.int64))], [*part.schema.names, "n_words", "n_tokens"])

    return documents.mapInArrow(count, T.StructType([
        *documents.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_tokens", T.LongType())]))


def document_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Words and greedy word pieces of every document.

    ``tokenizers`` is the folder with the vocabulary file; by default the one named by TOKENIZER_DIR.
    """
    automaton = build_automaton(read_vocabulary(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)))
    return count_tokens(spark.read.parquet(table_path(root, "documents")).select("doc_id", "text"), automaton).drop("text")
