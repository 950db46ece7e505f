"""Text operators on small invented rows, against plain Python versions."""

import base64
import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import bpe, language_id, packing, passages, quality, queries, simhash, store, token_files, url_filter

DOCS = "doc_id long, text string, lang string, source string"
#: Invented texts with unusual white space, scripts and strings of special tokens.
ODD = ["", None, " ", "a" * 900, "  x  \n \n  y\t z\0 \0 ", " lead", "trail  ", "<|endoftext|> it's we'll 12 345!!'s", "日本語 テキスト    x \x1c y\x85 z",
       "\x1f \x1f a \x1c b", "é" * 300, "\n\n\n a \n\n b", "a 　 b 　c", "The same. The same. the same?", "The same. The same. the same?"]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, texts, langs=None):
    rows = [(i, t, langs[i] if langs else "en", "s") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


def test_byte_pairs_match_the_library_and_decode(spark):
    path = tokenizer("byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    coded = bpe.decode_ids(bpe.encode_texts(documents(spark, ODD), path), path).collect()
    assert len(coded) == len(ODD)
    for r in coded:
        assert r.token_ids == library.encode_ordinary(ODD[r.doc_id] or "")
        assert bytes(r.decoded).decode() == (ODD[r.doc_id] or "")


def test_elias_fano_gives_every_number():
    rng = np.random.default_rng(3)
    for values in ([], [5], [0, 0, 0], [-7, 9, 9, 1000, 10**12], np.sort(rng.integers(-5, 10**7, 3000)).tolist()):
        coded = token_files.EliasFano.encode(np.array(values, np.int64))
        assert coded.decode().tolist() == values and [coded[i] for i in range(len(values))] == values


def test_token_files_hold_all_documents_in_order(spark, tmp_path):
    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    docs = documents(spark, ODD).unionByName(spark.createDataFrame([(None, "no id", None, None)], DOCS)).repartition(4)
    manifest = token_files.write_token_files(docs, str(tmp_path / "t"), path, 2, file_tokens=300)
    assert manifest.count() > 1
    expected = [(None, "no id"), *enumerate(ODD)]
    got = sorted(token_files.read_token_files(spark, str(tmp_path / "t")).collect(), key=lambda r: r.start)
    start = 0
    for r, (doc_id, text) in zip(got, expected, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (r.doc_id, r.start, r.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids
        start += len(ids)
    place, path = store.file_system(manifest.orderBy("part", "file").first().path)
    with place.open_input_stream(path) as f:
        content = token_files.TokenFile(f.read())
    assert content.document(1).tolist() == np.frombuffer(got[1].token_ids, "<u4").tolist()


def test_paths_get_the_scheme_of_their_store(spark):
    assert store.qualified(spark, "/some where/x") == "file:/some where/x"
    assert store.qualified(spark, "file:/a/b") == "file:/a/b"


def test_counts_are_those_of_the_ids(spark):
    path = tokenizer("byte_bpe_multi_50k.tiktoken")
    counted = {r.doc_id: r.n_tokens for r in bpe.token_counts(documents(spark, ODD), path).collect()}
    assert counted == {r.doc_id: len(r.token_ids) for r in bpe.encode_texts(documents(spark, ODD), path).collect()}


def test_token_files_of_an_empty_table(spark, tmp_path):
    token_files.write_token_files(documents(spark, []), str(tmp_path / "t"), tokenizer("byte_bpe_50k.json"), 2)
    assert token_files.read_token_files(spark, str(tmp_path / "t")).count() == 0


def brute_fingerprint(text, n):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def brute_groups(prints, most):
    group = list(range(len(prints)))
    for _ in prints:
        for a, b in itertools.combinations(range(len(prints)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= most:
                group[a] = group[b] = min(group[a], group[b])
    return group


def test_simhash_groups_match_all_pairs(spark):
    rng = random.Random(5)
    words = ["Wald", "see", "BERG", "tal", "über", "moor", "fluss", "hain"]
    long = [prose(rng, words, 900).split() for _ in range(6)]
    near = [" ".join([*x[:i], "anders", *x[i:]]) for x in long for i in (0, 400, 800)]
    texts = [*ODD, *map(" ".join, long), *near, "one two", "one two"]
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = [brute_fingerprint(t, 4) for t in texts]
    assert [got[i].fingerprint % 2**64 for i in range(len(texts))] == prints
    assert [got[i].component for i in range(len(texts))] == brute_groups(prints, 4)
    kept = {r.doc_id for r in simhash.drop_near_duplicates(documents(spark, texts)).collect()}
    assert kept == set(brute_groups(prints, 4))


def test_fingerprints_within_four_bits_are_linked_in_large_groups(spark):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    prints = {centre} | {centre ^ sum({1 << rng.randrange(64) for _ in range(k)}) for k in (1, 2, 3, 4) for _ in range(60)}
    prints = sorted(prints | {rng.getrandbits(64) for _ in range(200)})
    nodes = spark.createDataFrame([(i, p - (p >> 63 << 64)) for i, p in enumerate(prints)], "node long, fingerprint long")
    group = list(range(len(prints)))
    links = [(r.left, r.right) for r in simhash.fingerprint_links(nodes, 4).collect()]
    for _ in prints:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert group == brute_groups(prints, 4)


def brute_repeats(texts, n):
    places = Counter()
    words = [(t or "").encode().split() for t in texts]
    for w in words:
        places.update(tuple(w[i:i + n]) for i in range(len(w) - n + 1))
    return {d: covered for d, w in enumerate(words) if (covered := {
        i + k for i in range(len(w) - n + 1) if places[tuple(w[i:i + n])] > 1 for k in range(n)})}


def test_repeated_passages_match_all_windows(spark):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(400)]
    shared = [prose(rng, words, n) for n in (49, 50, 51, 130)]
    texts = [*ODD, *(f"{prose(rng, words, 30)}\n {s}  {prose(rng, words, rng.randrange(60))}" for s in shared for _ in range(3)),
             prose(rng, words, 300), "so " * 80]
    got = {r.doc_id: r for r in passages.repeated_passages(documents(spark, texts)).collect()}
    covered = {d: {i for a, b in r.passages for i in range(a, b)} for d, r in got.items()}
    assert covered == brute_repeats(texts, 50)
    kept = {r.doc_id: r.text for r in passages.drop_repeated_passages(documents(spark, texts)).collect()}
    assert set(range(len(ODD))) <= set(kept) and all(kept[i] == texts[i] for i in range(len(ODD)))
    for s in shared[1:]:  # one copy of each stays
        assert sum(s in (t or "") for t in kept.values()) == 1
    assert sum(shared[0] in (t or "") for t in kept.values()) == 3
    assert not {d for d in brute_repeats([kept.get(i) for i in range(len(texts))], 50) if d != len(texts) - 1}


def test_packing_places_every_token_once_within_the_budget(spark):
    rng = random.Random(2)
    lengths = [0, None, 1, 7, 7, 100, 5000, *(rng.randrange(1, 900) for _ in range(600))]
    df = spark.createDataFrame([(i, n, 0) for i, n in enumerate(lengths)], "doc_id long, n int, piece int")
    rows = packing.pack(df, F.col("n"), max_length=1000, batch_tokens=4000, buckets=5).collect()
    held = Counter()
    for r in rows:
        held[r.doc_id] += r.length
        assert r.start == r.piece * 1000 and r.length <= r.padded_length <= 1000
    assert held == {i: n or 0 for i, n in enumerate(lengths)} and len({r.padded_length for r in rows}) <= 5
    batches = {}
    for r in rows:
        batches.setdefault(r.batch_id, []).append(r)
    for batch in batches.values():
        assert sorted(r.slot for r in batch) == list(range(len(batch))) and sum(r.padded_length for r in batch) <= 4000
    full = [len(b) < 4000 // b[0].padded_length for b in batches.values()]
    assert sum(full) <= 5  # only a bucket's last batch has room
    assert packing.pack(df.limit(0), F.col("n")).count() == 0


def test_batches_are_measured_in_tokens(spark):
    path = tokenizer("byte_bpe_multi_50k.tiktoken")
    texts = [*ODD, "the weather " * 2000]  # the last has more bytes than a piece has tokens
    expected = {r.doc_id: len(r.token_ids) for r in bpe.encode_texts(documents(spark, texts), path).collect()}
    rows = queries.token_batches(documents(spark, texts)).collect()
    assert len(rows) == len(texts) and {r.doc_id: r.length for r in rows} == expected


def test_bucket_boundaries_are_optimal():
    rng = np.random.default_rng(0)
    lengths, n = np.array([1, 3, 4, 9, 10, 17, 30]), rng.integers(1, 50, 7)
    for buckets in (1, 2, 3, 9):
        padding = lambda bounds: sum(int(c) * (min(b for b in bounds if b >= x) - x) for x, c in zip(lengths, n))
        best = min(padding([*c, 30]) for k in range(min(buckets, 7)) for c in itertools.combinations(lengths[:-1].tolist(), k))
        found = packing.optimal_boundaries(lengths, n, n * lengths, buckets)
        assert len(found) <= buckets and padding(found) == best


def test_url_rules(spark):
    urls = ["http://shop.com/", "https://A.Example.COM/en/x?u=1", "http://www.example.com/en/", "http://m.www.example.com/en/a#b", "http://example.com/e",
            "http://b.net/es/1", "http://net/es/", "http://b.net/est", "nonsense", None, "ftp://x.org", "http://notexample.com/en/", "://", "http://b.net/es/1"]
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("x.org", "block"), (None, "block"),
             ("x.org", "allow")]
    pages = spark.createDataFrame([(min(i, 12) if u != urls[5] else 5, u, "host") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = Counter((r.page_id, r.host, r.path, r.rule, r.verdict) for r in
                  url_filter.judge_urls(pages, spark.createDataFrame(rules, "rule string, verdict string")).collect())
    assert got == Counter([
        (0, "shop.com", "/", "com/", "allow"), (1, "a.example.com", "/en/x", "example.com/en/", "block"),
        (2, "www.example.com", "/en/", "www.example.com/en/", "allow"), (3, "m.www.example.com", "/en/a", "www.example.com/en/", "allow"),
        (4, "example.com", "/e", "com/", "allow"), (5, "b.net", "/es/1", "net/es/", "block"), (5, "b.net", "/es/1", "net/es/", "block"),
        (6, "net", "/es/", "net/es/", "block"), (7, "b.net", "/est", None, "allow"), (8, "", "", None, "allow"), (9, "", "", None, "allow"),
        (10, "x.org", "", "x.org", "block"), (11, "notexample.com", "/en/", "com/", "allow"), (12, "", "", None, "allow")])


WORDS = {"en": "the of and river mountain houses with strong weather is", "de": "der und über straßen mit häuser ist wetter größe nicht",
         "es": "el de y niños con montaña casas es río fuerte"}


def test_languages_of_texts_not_learned_from(spark):
    rng = random.Random(4)
    langs = [rng.choice([*WORDS, *WORDS, None]) for _ in range(500)]
    texts = [prose(rng, WORDS[lang or "en"].split(), rng.randrange(4, 60)) for lang in langs]
    docs = documents(spark, texts, langs)
    model = language_id.fit(docs.where("doc_id < 300"))
    found = {r.doc_id: r for r in language_id.identify(docs.where("doc_id >= 300").unionByName(
        spark.createDataFrame([(900, None, None, None), (901, " 12 ²! ", "en", None)], DOCS)), model).collect()}
    right = [found[i].lang_pred == (langs[i] or "en") for i in range(300, 500)]
    assert sum(right) / len(right) > 0.98 and all(0 <= r.score <= 1 for r in found.values())
    assert sum(found[i].accepted for i in range(300, 500)) > 190
    assert [(found[i].lang_pred, found[i].score, found[i].accepted) for i in (900, 901)] == [("und", 0, False)] * 2
    nothing = language_id.fit(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify(docs.limit(3), nothing).collect()} == {"und"}


def test_every_one_of_many_languages_is_learned(spark):
    rng = random.Random(6)
    names = [f"l{i:02}" for i in range(12)]
    # Invented languages with letters of their own, in a table sorted by language.
    words = {name: [chr(0x4E00 + 40 * i + k) * 2 for k in range(20)] for i, name in enumerate(names)}
    langs = [name for name in names for _ in range(60)]
    docs = documents(spark, [prose(rng, words[lang], 20) for lang in langs], langs)
    model = language_id.fit(docs, per_language=50, most=240)
    assert model.languages == names
    found = language_id.identify(docs, model).collect()
    assert sum(r.lang_pred == langs[r.doc_id] for r in found) > 0.95 * len(langs)


def test_texts_of_a_language_never_learned_are_rejected(spark):
    rng = random.Random(7)
    langs = [rng.choice([*WORDS]) for _ in range(600)]
    docs = documents(spark, [prose(rng, WORDS[lang].split(), 40) for lang in langs], langs)
    model = language_id.fit(docs)
    other = "jest nie się że przez które może także gdzie książka wszystko czy".split()
    unknown = language_id.identify(documents(spark, [prose(rng, other, 40) for _ in range(100)]), model).collect()
    assert sum(r.score >= 0.5 for r in unknown) > 50 and sum(r.accepted for r in unknown) < 5
    assert language_id.identify(docs, model).where("accepted").count() > 0.97 * len(langs)


def brute_surprise(good, order=3):
    """Interpolated modified Kneser-Ney, straight from its definition."""
    split = lambda text: ("",) * (order - 1) + tuple(re.findall(r"\w+|[^\w\s]", text))
    levels = [Counter() for _ in range(order)]
    for t in good:
        line = split(t)
        levels[-1].update(line[i:i + order] for i in range(len(line) - order + 1))
    for k in range(order - 2, -1, -1):
        levels[k].update(g[1:] for g in levels[k + 1])
    taken = []
    for level in levels:
        n = [0, *(sum(c == i for c in level.values()) for i in range(1, 5))]
        y = n[1] / (n[1] + 2 * n[2]) if n[1] else 0.5
        d = [i - (i + 1) * y * n[i + 1] / n[i] if n[i] else i / 2 for i in (1, 2, 3)]
        taken.append([0, *(min(max(x, 0.05), i - 0.05) for i, x in enumerate(d, 1))])

    def p(gram):
        if not gram:
            return 1 / (len(levels[0]) + 1)
        level, d = levels[len(gram) - 1], taken[len(gram) - 1]
        after = [level[gram[:-1] + word] for word in levels[0]]
        if not sum(after):
            return p(gram[1:])
        return (level[gram] - d[min(level[gram], 3)] + sum(d[min(c, 3)] for c in after) * p(gram[1:])) / sum(after)
    return lambda text: np.exp(-np.mean([np.log(p(split(text)[i:i + order])) for i in range(len(split(text)) - order + 1)]))


def test_perplexity_matches_the_definition_and_rejects_noise(spark):
    rng = random.Random(8)
    texts = [prose(rng, WORDS["en"].split(), 30) for _ in range(60)] + ["x#q%% zz@@ 19 ~~ kk", "", None, "Ünlü"]
    docs = documents(spark, texts)
    trusted = docs.where("doc_id < 50").select("doc_id")
    found = {r.doc_id: r for r in quality.score_documents(docs, trusted, quantile=1.0).collect()}
    held = {r.doc_id for r in trusted.where(F.pmod(F.xxhash64("doc_id"), F.lit(quality.HELD_OUT)) == 0).collect()}
    expected = brute_surprise([texts[i] for i in range(50) if i not in held])
    for i in (0, 55, 60, 63):
        assert found[i].perplexity == pytest.approx(expected(texts[i]), rel=1e-4)
    assert found[61].perplexity is None and found[62].perplexity is None
    assert [i for i in range(50, 64) if not found[i].accepted][-4:] == [60, 61, 62, 63] and all(found[i].accepted for i in held)
    free = quality.score_documents(docs, trusted.limit(0)).collect()
    assert sorted(r.doc_id for r in free if not r.accepted) == [61, 62]
    assert quality.score_documents(docs.limit(0), trusted).count() == 0


def test_ordinary_words_said_over_and_over_are_rejected(spark):
    rng = random.Random(3)
    texts = [prose(rng, WORDS["en"].split(), 30) for _ in range(60)] + ["the " * 50, "strong weather " * 30]
    docs = documents(spark, texts)
    found = {r.doc_id: r for r in quality.score_documents(docs, docs.where("doc_id < 50").select("doc_id"), quantile=1.0).collect()}
    assert [i for i in range(50, 62) if not found[i].accepted][-2:] == [60, 61] and sum(found[i].accepted for i in range(60)) > 55


def test_languages_with_few_trusted_documents_keep_their_clean_ones(spark):
    rng = random.Random(12)
    sizes = {"en": 3000, **{f"few{i}": 1 + i % 3 for i in range(30)}, **{f"some{i}": 12 for i in range(30)}}
    draw = lambda lang: math.exp(rng.gauss(5.5 if lang[:4] == "some" else 5, 0.3))
    sample = spark.createDataFrame([(lang, draw(lang)) for lang, n in sizes.items() for _ in range(n)], "lang string, perplexity double")
    limits = {r.lang: r.own for r in quality.perplexity_limits(sample, 0.99).collect()}
    rejected = lambda kind: np.mean([draw(lang) > limits[lang] for lang in sizes if lang.startswith(kind) for _ in range(200)])
    assert limits.keys() == sizes.keys() and max(map(rejected, ("en", "few", "some"))) < 0.03


def test_crc_of_ids_is_that_of_the_stored_integers(spark):
    ids = np.array([5, 70_000, 2], "<u4").tobytes()
    assert spark.createDataFrame([(bytearray(ids),)], "b binary").select(F.crc32("b")).first()[0] == zlib.crc32(ids)
