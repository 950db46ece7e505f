"""SentencePiece ids from the table of distinct words equal those of the library."""

import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from ledgerlens.llm import pieces

#: Invented texts with unusual white space, markers, scripts and control symbols.
ODD = [None, "", " ", "  ", "a", " a", "a ", "a  b", "▁", "▁▁ a▁b ", "x\0 y\0", " \t\n x", "<s> </s> <unk> <0x41>", "日本 😀 " * 3, "a" * 5000, " " * 70 + "q", "a  b"]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


def test_ids_and_texts_match_the_library(spark, model_file, library):
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(ODD)] + [(0, "again", 6), (None, "no id", 7)], "doc_id long, text string, token_ids int")
    coded = pieces.decode_pieces(pieces.encode_pieces(docs, model_file), model_file).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in coded) == sorted([*((False, i) for i in range(len(ODD))), (False, 0), (True, 0)])
    texts = {(i, tuple(library.encode(t or ""))) for i, t in [*enumerate(ODD), (0, "again"), (None, "no id")]}
    assert {(r.doc_id, tuple(r.token_ids)) for r in coded} == texts
    assert all(r.decoded == library.decode(r.token_ids) for r in coded if r.token_ids)


def test_random_texts_through_a_table_that_starts_afresh(model_file, library):
    rng = random.Random(5)
    texts = ["".join(rng.choice(["a", "b", " ", "▁", "é", "\0", "\n", "日", "ab", "the"]) for _ in range(rng.randrange(14))) for _ in range(2000)]
    encode = pieces.word_encoder(library, most=300)
    for a in range(0, len(texts), 100):
        ids, ends = encode(pa.array(texts).slice(a, 100))
        assert [ids[x:y].tolist() for x, y in zip(ends, ends[1:])] == library.encode(texts[a:a + 100])


def test_null_ids_and_empty_tables(spark, model_file):
    rows = spark.createDataFrame([(1, None), (2, [])], "doc_id long, token_ids array<int>")
    assert {r.doc_id: r.decoded for r in pieces.decode_pieces(rows, model_file).collect()} == {1: None, 2: ""}
    none = spark.range(0).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    assert pieces.encode_pieces(none, model_file).collect() == []
