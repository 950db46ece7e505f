"""SentencePiece encoding through a table of distinct words, and decoding.

A SentencePiece BPE model marks white space with a character of its own, which stands before the
word that follows. Where no piece of the vocabulary holds a marker after another character, no
merge ever crosses from one marked word to the next. So each slice of text is cut into marked
words, the distinct ones are numbered, only those not yet in the table are segmented, and the ids
of the whole texts are gathered from the table by position. The table lives in the worker process
and starts afresh once it is full, so its size is bounded whatever the corpus holds; nothing is
shuffled, and a lost task needs only its own rows again.

Defined cases: a null or empty text has no ids and decodes to an empty text; null ids decode to
null; a marker character in the text counts as a space, as in the model; control symbols written in
a text are ordinary text; rows with equal ids are each encoded; other columns are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.units import SPACE, UnitEncoder, strings, text_bytes, text_slices

MARKER = "▁"


def marked_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The marked words of all texts, each without its first marker, and how many each text has.

    The model sets a marker before a text, so a text's first word keeps all spaces it starts with.
    A later word starts at a space that follows another character; that space is its marker."""
    data, offsets = text_bytes(pc.replace_substring(texts, MARKER, " "))
    cut = data == SPACE
    cut[1:] &= data[:-1] != SPACE
    starts = offsets[:-1][np.diff(offsets) > 0]
    cut[starts] = False  # a space at a text's start may follow the last character of the text before
    begins = cut.copy()
    begins[starts] = True
    places, kept = np.flatnonzero(begins), data[~cut]
    before = np.cumsum(cut)[places] - cut[places]
    return strings(kept, np.append(places - before, len(kept))), np.diff(np.searchsorted(places, offsets))


def word_encoder(library: sentencepiece.SentencePieceProcessor, most: int = 600_000) -> UnitEncoder:
    """Encodes texts by their distinct marked words. Fails for a model that this doesn't hold for."""
    pieces = (library.id_to_piece(i) for i in range(library.get_piece_size()))
    if any(MARKER in p.lstrip(MARKER) for p in pieces) or library.normalize(" ﬁ  a ") != "▁▁ﬁ▁▁a▁":
        raise ValueError("the model has pieces across words or rewrites text; words can't be segmented on their own")

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = library.encode(words, num_threads=1)
        if "" in words:  # a marker alone: the library gives an empty text no ids
            found[words.index("")] = [library.piece_to_id(MARKER)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for x in found for i in x), np.int32, int(sizes.sum())), sizes

    return UnitEncoder(encode, marked_words, most)


_known: dict[int, tuple[sentencepiece.SentencePieceProcessor, UnitEncoder]] = {}


def _model(content: bytes) -> tuple[sentencepiece.SentencePieceProcessor, UnitEncoder]:
    """One for each worker process, so that later tasks find known words."""
    if (key := hash(content)) not in _known:
        library = sentencepiece.SentencePieceProcessor(model_proto=content)
        _known[key] = library, word_encoder(library)
    return _known[key]


def _broadcast(df: DataFrame, model_file: str):
    with open(model_file, "rb") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode_pieces(df: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, token_ids array<int>) for every row: whole texts, no begin or end ids."""
    model = _broadcast(df, model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, "text"):
            ids, ends = _model(model.value)[1](rows.column("text"))
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.ListArray.from_arrays(ends.astype(np.int32), ids)], names=[id_col, "token_ids"])

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"`{id_col}` {kind}, token_ids array<int>")


def decode_pieces(df: DataFrame, model_file: str, ids_col: str = "token_ids", decoded_col: str = "decoded") -> DataFrame:
    """``df`` with the text that each row's ids stand for, as the library decodes them."""
    model = _broadcast(df, model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                rows = batch.slice(a, 500)
                decode = _model(model.value)[0].decode
                texts = [None if x is None else decode(x) if x else "" for x in rows.column(ids_col).to_pylist()]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], names=[*rows.schema.names, decoded_col])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    return df.mapInArrow(run, f"{kinds}, `{decoded_col}` string")
