"""Each operator over a folder of corpus tables: documents, labels, pages, embeddings.

Every function takes the session and the folder, reads whole tables, and returns a result of
slim columns; the operators' own results (texts, ids, files) are behind them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (bpe, language_id, packing, passages, pieces, quality, simhash, token_files, url_filter, vector_dedup,
                            vector_search, whitening)
from ledgerlens.llm.store import stored
from ledgerlens.sources.workspace import shared_dir

#: Ends a document in the token files.
END_ID = 2
URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, by a hash of the id, is never learned from."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language_id.identify(docs, language_id.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, and report what the files hold."""
    target = f"{shared_dir(spark)}/llm/tokens-{uuid.uuid4().hex}"
    token_files.write_token_files(_table(spark, folder, "documents"), target, _tokenizer("byte_bpe_50k.json"), END_ID)
    return token_files.read_token_files(spark, target).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages may be used, by host and path."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), spark.createDataFrame(URL_RULES, "rule string, verdict string"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of every twentieth vector."""
    return vector_search.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of 50 words or more which occur elsewhere as well."""
    words = lambda ranges: F.aggregate(ranges, F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return passages.repeated_passages(_table(spark, folder, "documents")).select(
        "doc_id", F.size("passages").alias("n_passages"), words("passages").alias("repeated_words"),
        words("later").alias("later_words"), "passages")


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors linked at a cosine of 0.9 or more."""
    return vector_dedup.link_vectors(_table(spark, folder, "embeddings"), 0.9)


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of documents that people found good and not toxic."""
    return _table(spark, folder, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document against trusted text, and whether it is accepted."""
    return quality.score_documents(_table(spark, folder, "documents"), trusted_documents(spark, folder))


def document_byte_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    coded = bpe.decode_ids(bpe.encode_texts(_table(spark, folder, "documents"), ranks), ranks)
    ids = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    model = _tokenizer("piece_bpe_32k.model")
    coded = pieces.decode_pieces(pieces.encode_pieces(_table(spark, folder, "documents"), model), model)
    ids = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 components of largest variance of every vector, in standard deviations."""
    found = whitening.whiten(_table(spark, folder, "embeddings"), components=16, scale=64, shift=1_000_000)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def token_batches(docs: DataFrame) -> DataFrame:
    """Every document's place in padded training batches, measured in byte-pair tokens."""
    counts = stored(bpe.token_counts(docs, _tokenizer("byte_bpe_multi_50k.tiktoken")), "token-counts")
    return packing.pack(counts, F.col("n_tokens"))


def document_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Training batches of all documents."""
    return token_batches(_table(spark, folder, "documents"))
