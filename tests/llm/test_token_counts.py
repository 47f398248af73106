import os
import re
from functools import lru_cache

from hypothesis import given, settings
from hypothesis import strategies as st
import numpy as np

from hourglass.llm.token_counts import VOCABULARY_FILE, build_automaton, count_pieces, count_tokens, document_token_counts, read_vocabulary


def greedy(word, pieces):
    """Longest piece first, one after the other; None if the word can't be split."""
    symbols, at, n = (*word, 256), 0, 0
    while at < len(symbols):
        size = next((k for k in range(len(symbols) - at, 0, -1) if symbols[at:at + k] in pieces), 0)
        if not size:
            return 1
        at, n = at + size, n + 1
    return n


@settings(max_examples=200, deadline=None)
@given(st.sets(st.text("ab", min_size=1, max_size=5), max_size=12), st.sets(st.text("ab", max_size=3), max_size=6),
       st.lists(st.text("ab", min_size=1, max_size=12), min_size=1, max_size=10))
def test_small_vocabularies(inner, last, words):
    pieces = {tuple(x.encode()) for x in inner} | {(*x.encode(), 256) for x in last}
    end = np.cumsum([len(x) for x in words])
    if pieces:
        got = count_pieces(np.frombuffer("".join(words).encode(), np.uint8), np.append(0, end[:-1]), end, build_automaton(sorted(pieces)))
        assert got.tolist() == [greedy(x.encode(), pieces) for x in words]


def test_tables_and_odd_rows(spark, sf0001, odd):
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    pieces = set(vocabulary)
    split = lru_cache(maxsize=None)(lambda word: greedy(word, pieces))
    for root in (sf0001, odd):
        texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
        for row in document_token_counts(spark, root).collect():
            words = re.findall(rb"[^\x20\x09-\x0D]+", texts[row.doc_id].encode().lower())
            assert (row.n_words, row.n_tokens) == (len(words), sum(map(split, words)))
    frame = spark.createDataFrame([(1, "a b", 1), (1, "a b", 1), (None, None, 1)], "doc_id long, text string, n_words int")
    assert sorted(r.n_tokens for r in count_tokens(frame, build_automaton(vocabulary)).collect()) == [0, 2, 2]
    assert count_tokens(frame.limit(0), build_automaton(vocabulary)).count() == 0
