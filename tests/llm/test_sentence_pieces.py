import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hourglass.llm.sentence_pieces import MODEL_FILE, decode_ids, encode_documents, encode_texts, encoded_documents, read_model

sentencepiece = pytest.importorskip("sentencepiece")
PATH = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
PIECES = read_model(PATH)
LIBRARY = sentencepiece.SentencePieceProcessor(model_file=PATH)


def check(texts):
    ids, offsets = encode_texts(texts, PIECES)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == LIBRARY.encode(texts)
    data, at = decode_ids(ids, offsets, PIECES)
    assert [bytes(data[a:b]).decode() for a, b in zip(at, at[1:])] == [LIBRARY.decode(x) for x in LIBRARY.encode(texts)]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from(" \n\t▁aeinostrz.,!1é"), st.characters(exclude_categories=["Cs"])), max_size=60), max_size=8))
def test_any_text_encodes_as_the_library_does(texts):
    check([x.replace("\0", "") for x in texts])


def test_made_up_hard_texts():
    check(["", " ", "  ", " " * 40, "\n\n", "aaaaaaaaaaaaaaaaa", "ererererererer" * 30, "abcabc" * 400, "a  b   c    d", "日本語 text 🙂", "<s> <unk> <0x0A>",
           "".join(np.random.default_rng(1).choice(list("etaoinshr"), 3000))])


def test_tables(spark, sf0001, odd):
    for root in (sf0001, odd):
        rows = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
        want = {}
        for row in rows:
            ids = LIBRARY.encode(row.text or "")
            want[row.doc_id] = (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                                hashlib.sha256(LIBRARY.decode(ids).encode()).hexdigest())
        assert {r[0]: tuple(r)[1:] for r in encoded_documents(spark, root).collect()} == want


def test_keeps_rows_and_replaces_clashing_columns(spark):
    frame = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x"), (None, None, None)], "doc_id long, text string, ids string")
    got = encode_documents(frame, PATH).collect()
    assert sorted((r.doc_id or 0, r.decoded, len(r.ids)) for r in got) == [(0, "", 0), (1, "a b", 2), (1, "a b", 2)]
    assert encode_documents(frame.limit(0), PATH).count() == 0
