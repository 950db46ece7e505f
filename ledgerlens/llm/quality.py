"""Quality classifier: perplexity under an n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney model of word 3-grams, counted over all trusted
documents. Words end at white space; a punctuation mark or symbol is a word of its own. The model
grows with the trusted text, so no task holds it: each part of the corpus asks shards of the hash
space for the counts of its own n-grams, in packed blocks (see ``gram_blocks``), and then scores its
documents.

A document is rejected if its perplexity exceeds a high quantile of the perplexities that trusted
documents of its language have; these are held out from the counts. One word or phrase said over
and over can have a low perplexity, so a document is also rejected if most of its n-grams repeat
earlier ones of its own, and more of them than in nearly all trusted documents.

Defined cases: a null text, or one without words, has no perplexity and is rejected; a language with
few or no held-out documents borrows from all languages (see ``perplexity_limits``); without trusted text nothing else is
rejected; a null language is one of its own; rows with equal ids are each scored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerlens.llm.gram_blocks import MESSAGE, PartGrams, answers, count_pairs, count_words, hash_bits
from ledgerlens.llm.store import Parts, part_batches, stored
from ledgerlens.llm.units import text_slices

ORDER = 3
#: One trusted document in so many sets the thresholds instead of being counted.
HELD_OUT = 5
#: Documents in a part. A task holds some fifty bytes for each word of its part.
PART_ROWS = 5_000
SCORES = "lang string, n_bytes long, perplexity double, repeated double"


def text_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each word, as a column of hashes, newest first, and the number of words in each text.
    Zeros stand before a text's start. Marks are only looked for in the different runs between white space."""
    split = pc.utf8_split_whitespace(pc.fill_null(texts, ""))
    runs = pc.list_flatten(split).dictionary_encode()
    apart = pc.utf8_split_whitespace(pc.replace_substring_regex(runs.dictionary, r"([\pP\pS])", r" \1 "))
    coded = pc.list_flatten(apart).dictionary_encode()
    hashes = np.array([(xxhash.xxh32_intdigest(w) or 1) if w else 0 for w in coded.dictionary.to_numpy(zero_copy_only=False)], np.uint32)
    words, run = hashes[coded.indices.to_numpy()], pc.list_parent_indices(apart).to_numpy()
    words, sizes = words[words > 0], np.bincount(run[words > 0], minlength=len(runs.dictionary))
    run = runs.indices.to_numpy()
    each = sizes[run]
    line = words[np.arange(each.sum()) + np.repeat((np.cumsum(sizes) - sizes)[run] - (np.cumsum(each) - each), each)]
    text = np.repeat(pc.list_parent_indices(split).to_numpy(), each)
    padded = np.zeros(len(line) + (ORDER - 1) * len(texts), np.uint32)
    places = np.arange(len(line)) + (ORDER - 1) * (text + 1)
    padded[places] = line
    return np.stack([padded[places - i] for i in range(ORDER)]), np.bincount(text, minlength=len(texts))


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """The documents in slices: what they are without their text (id, lang, n_bytes), their n-grams, and how many each has."""
    for part in text_slices(batches, "text"):
        if len(part):
            sizes = pc.fill_null(pc.binary_length(part.column("text")), 0).cast(pa.int64())
            about = pa.table({"id": part.column("id"), "lang": pc.fill_null(part.column("lang"), ""), "n_bytes": sizes})
            yield about, *text_grams(part.column("text"))


def discounts(times: list[int]) -> np.ndarray:
    """What is taken from counts of zero, one, two, and three or more, given how many n-grams occur
    once to four times."""
    once = times[0] / (times[0] + 2 * times[1]) if times[0] else 0.5
    raw = [i - (i + 1) * once * times[i] / times[i - 1] if times[i - 1] else i / 2 for i in (1, 2, 3)]
    return np.array([0, *(min(max(d, 0.05), i - 0.05) for i, d in enumerate(raw, 1))])


def _interpolated(n: np.ndarray, total: np.ndarray, sizes: np.ndarray, taken: np.ndarray, shorter: np.ndarray | float) -> np.ndarray:
    """Probability of words counted ``n`` times after contexts counted ``total`` times, of which ``sizes``
    words once, twice and more; what is taken from counts goes to the ``shorter`` n-gram's probability."""
    own = n - taken[np.minimum(n, 3)] + np.tensordot(taken[1:], sizes, 1) * shorter
    return np.where(total > 0, own / np.maximum(total, 1), shorter)


def score_part(batches: Iterable[pa.RecordBatch], told: pa.Table, bits: int, taken: list[np.ndarray], overall: list[int]) -> Iterator[pa.Table]:
    """Perplexity of each document of a part. ``told`` has the counts of its n-grams, ``taken`` the discounts
    for one, two and three words; ``overall``: of all known words, how many end one pair, two, and more;
    the sum of these pairs; and the number of words."""
    slices = list(_slices(batches))
    part_grams = PartGrams([(grams, np.zeros(grams.shape[1], bool)) for _, grams, _ in slices], bits)
    *words, ending = answers(told, 4)
    grams_n, *pairs, preceded = answers(told, 3) or [np.zeros(0, np.int64)] * 6
    for part, grams, sizes in slices:
        gram, first, last, newest, middle = part_grams.places(*grams)
        p = _interpolated(ending[newest], np.int64(overall[3]), np.array(overall[:3]), taken[0], 1 / (overall[4] + 1))
        p = _interpolated(preceded[last], words[0][middle], np.stack([w[middle] for w in words[1:]]), taken[1], p)
        p = _interpolated(grams_n[gram], pairs[0][first], np.stack([x[first] for x in pairs[1:]]), taken[2], p)
        text = np.repeat(np.arange(len(sizes)), sizes)
        held = np.sort(text << 32 | gram)
        repeats = np.bincount(held[1:][held[1:] == held[:-1]] >> 32, minlength=len(sizes)) / np.maximum(sizes, 1)
        mean = np.bincount(text, -np.log(p), len(sizes)) / np.maximum(sizes, 1)
        yield part.append_column("perplexity", pa.array(np.exp(mean), mask=sizes == 0)).append_column("repeated", pa.array(repeats))


def perplexity_limits(sample: DataFrame, quantile: float) -> DataFrame:
    """(lang, own): the highest perplexity accepted in each language of ``sample`` (lang, perplexity).

    A quantile needs several documents above it. A language with fewer takes its median, raised as
    far as the quantile of all languages' documents lies above the medians of their languages; with
    under ten documents the median says little either, and the limit is at least that of all."""
    high = lambda column: F.percentile_approx(column, quantile, 10_000)
    each = sample.groupBy("lang").agg(F.count("perplexity").alias("n"), high("perplexity").alias("own"),
                                      F.percentile_approx("perplexity", 0.5, 10_000).alias("median"))
    above = sample.join(each, "lang").agg(high(F.col("perplexity") / F.col("median")).alias("above"), high("perplexity").alias("all"))
    borrowed = F.greatest("own", F.col("median") * F.col("above"), F.when(F.col("n") < 10, F.col("all")))
    return each.crossJoin(F.broadcast(above)).select(
        "lang", F.when(F.col("n") * (1 - quantile) >= 5, F.col("own")).otherwise(borrowed).alias("own"))


def score_documents(docs: DataFrame, trusted: DataFrame, quantile: float = 0.99, id_col: str = "doc_id",
                    text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(id, lang, n_bytes, perplexity, threshold, accepted) for every document. ``trusted`` has the
    ids of the documents whose text is known to be good."""
    parts = Parts(docs.select(id_col, text_col, lang_col), "quality-parts", PART_ROWS)
    return score_parts(parts, trusted, quantile, id_col, text_col, lang_col)


def score_parts(parts: Parts, trusted: DataFrame, quantile: float = 0.99, id_col: str = "doc_id",
                text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``score_documents`` for documents that are stored as parts already."""
    paths, kind = parts.paths, parts.table.schema[id_col].dataType.simpleString()
    shards = max(1, len(paths))
    bits = hash_bits(parts.table.agg(F.sum(F.length(text_col))).first()[0] or 0)
    good = trusted.select(F.col(id_col).alias("id")).dropna().distinct()
    held_out = F.pmod(F.xxhash64("id"), F.lit(HELD_OUT)) == 0
    read = lambda part: (b.rename_columns(["id", "text", "lang"]) for b in part_batches(paths[part], [id_col, text_col, lang_col]))

    def ask(key: tuple, rows: pa.Table) -> pa.Table:
        part, ids = key[0].as_py(), rows["id"].drop_null().to_numpy()
        trusted_words = lambda batch, sizes: np.repeat(np.isin(batch.column("id").to_numpy(zero_copy_only=False), ids), sizes)
        return PartGrams([(grams, trusted_words(batch, sizes)) for batch, grams, sizes in _slices(read(part))], bits).asked(part, shards)

    def score(key: tuple, rows: pa.Table) -> pa.Table:
        found = list(score_part(read(key[0].as_py()), rows, bits, taken, overall))
        return pa.concat_tables(found) if found else empty

    counted = parts.located(id_col).withColumnRenamed(id_col, "id").join(good.where(~held_out), "id")
    every = parts.numbers().select("part", F.lit(None).cast(kind).alias("id"))
    asked = parts.spread(counted.select("part", "id").unionByName(every)).groupBy("part").applyInArrow(ask, MESSAGE)
    pairs = stored(asked.repartition(shards, "shard").groupBy("shard").applyInArrow(lambda rows: count_pairs(rows, shards, bits), MESSAGE), "quality-pairs")
    words = stored(pairs.where("step = 2").repartition(shards, "shard").groupBy("shard").applyInArrow(count_words, MESSAGE), "quality-words")
    total = lambda df, n: [v or 0 for v in df.where("step = 0").agg(*(F.sum(F.col("tally")[i]) for i in range(n))).first()]
    (*ending, more, pairs_known, words_known), of_pairs = total(words, 7), total(pairs, 8)
    taken = [discounts(ending), discounts(of_pairs[4:]), discounts(of_pairs[:4])]
    overall = [ending[0], ending[1], more, pairs_known, words_known]
    empty = pa.table({"id": [], "lang": [], "n_bytes": [], "perplexity": [], "repeated": []}).cast(to_arrow_schema(
        parts.spark.createDataFrame([], f"id {kind}, {SCORES}").schema))
    told = pairs.where("step = 3").unionByName(words.where("step = 4"))
    scored = stored(parts.spread(told).groupBy("part").applyInArrow(score, f"id {kind}, {SCORES}"), "quality-scores")
    high = F.percentile_approx("perplexity", quantile, 10_000)
    sample = scored.join(good.where(held_out), "id").where("perplexity is not null")
    limits = perplexity_limits(sample, quantile)
    overall = sample.agg(high).first()[0]
    usual = scored.join(good, "id").agg(F.percentile_approx("repeated", quantile, 10_000)).first()[0]
    most_repeated = 1.0 if usual is None else max(0.5, usual)
    return (scored.join(limits, "lang", "left")
            .withColumn("threshold", F.coalesce("own", F.lit(overall).cast("double"), F.lit(float("inf"))))
            .select(F.col("id").alias(id_col), "lang", "n_bytes", "perplexity", "threshold",
                    F.coalesce((F.col("perplexity") <= F.col("threshold")) & (F.col("repeated") <= most_repeated), F.lit(False)).alias("accepted")))
