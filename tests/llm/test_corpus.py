"""Corpus tools against brute force, exact round trips and planted cases, on small rows made up for the tests."""

import base64
import gzip
import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from snapkeep.llm import (
    byte_bpe,
    components,
    decontamination,
    exact_dedup,
    language,
    quality,
    similarity_join,
    token_counts,
    token_files,
    toxicity,
    warc,
)

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "doc_id long, text string, lang string, source string, digest int, token int"
WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "tu", "sa", "re") for b in ("ra", "ne", "sto", "vik", "lum", "do", "x")]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def frame(spark, texts):
    """Documents whose extra columns have names that the operators use themselves."""
    rows = [(i, t, None if i % 3 else "en", None if i % 5 else "s1", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


ODD = [None, "", " ", "\n\t ", "a", "a  b　c", "don't 'RE 'll''s", "\x1c\x85 x", "é 漢字 😀" * 3, "x" * 3000, "ab " * 9000, "a"]


def test_bpe_equals_library_and_round_trips(spark):
    path = byte_bpe.default_vocabulary()
    ranks = byte_bpe.Vocabulary(byte_bpe.read_vocabulary(path)).ranks
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choice("'strevlmd  \n\t ab1²é漢.!") for _ in range(rng.randint(0, 50))) for _ in range(300)]
    docs = frame(spark, texts)
    found = {r["doc_id"]: r for r in byte_bpe.decode(byte_bpe.encode(docs, path), path).collect()}
    for i, text in enumerate(texts):
        assert found[i]["token_ids"] == library.encode_ordinary(text or "")
        assert bytes(found[i]["decoded"]) == (text or "").encode()
    assert byte_bpe.encode_and_decode(docs.limit(0), path).count() == 0


def test_exact_duplicates(spark):
    texts = ODD + ["hot  text"] * 40 + ["hot text", "other"] + [None]
    key = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    same = {k: [i for i, x in enumerate(key) if x == k] for k in key}
    want = [(i, same[k][0], len(same[k]), i == same[k][0], hashlib.sha256(k.encode()).hexdigest()) for i, k in enumerate(key)]
    for support in (0.001, 0.3):  # all groups verified as frequent, and only the largest
        assert rows(exact_dedup.duplicate_groups(frame(spark, texts), support=support)) == sorted(want, key=str)
    assert exact_dedup.without_duplicates(frame(spark, texts)).count() == len(same)
    assert exact_dedup.duplicate_groups(frame(spark, texts).limit(0)).count() == 0


def test_exact_duplicates_with_repeated_and_null_ids(spark):
    texts = [(1, "a"), (1, "a"), (1, "b"), (2, "a"), (2, "c"), (None, "a"), (None, "d"), (None, "d"), (3, None), (3, "")]
    docs = spark.createDataFrame([(*row, 0) for row in texts], "doc_id long, text string, sha256 int").repartition(3)
    found = [(r["doc_id"], r["text"] or "") for r in exact_dedup.without_duplicates(docs).collect()]
    assert sorted(found, key=str) == sorted([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (3, "")], key=str)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    rng = random.Random(8)
    texts = ODD[:6] + [sentence(rng, 60) for _ in range(15)]
    for base in (texts[6], texts[7]):  # chains of edits, so that groups hold unlinked pairs
        for _ in range(25):
            words = base.split()
            for _ in range(rng.randint(1, 3)):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
            texts.append(" ".join(words))
            base = rng.choice([base, texts[-1]])
    common = sentence(rng, 30)
    texts += [f"{common} {sentence(rng, rng.randint(3, 60))}" for _ in range(20)]
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    want = sorted(((i, len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))), key=str)
    assert rows(similarity_join.near_duplicates(frame(spark, texts))) == want
    monkeypatch.setattr(similarity_join, "BROADCAST_IDS", 0)
    monkeypatch.setattr(similarity_join, "TURNS", 0)
    assert rows(similarity_join.near_duplicates(frame(spark, texts))) == want
    assert similarity_join.near_duplicates(frame(spark, texts).limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100), (60, 50), (50, 60)]
    found = dict(map(tuple, components.components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**dict.fromkeys(range(1, 41), 0), 60: 50}


def test_decontamination_tolerates_substitutions(spark):
    rng = random.Random(1)
    items = [sentence(rng, 20), sentence(rng, 40), None, "", "..."]
    changed = items[1].split()
    changed[4], changed[13], changed[30] = "new", "other", "words"
    texts = ODD + [f"{sentence(rng, 30)} {items[0].upper()}!", " ".join(changed), sentence(rng, 200), " ".join(items[0].split()[:8])]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for limit in (10**6, 0):  # broadcast and shuffled seeds
        found = decontamination.benchmark_overlaps(frame(spark, texts), bench, broadcast_seeds=limit).collect()
        assert {(r["doc_id"], r["item_id"], r["matched_words"]) for r in found} == {(len(ODD), 0, 20), (len(ODD) + 1, 1, 37)}
    assert decontamination.benchmark_overlaps(frame(spark, texts), bench.limit(0)).count() == 0


def overlaps(spark, texts, items):
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r["doc_id"], r["item_id"]) for r in decontamination.benchmark_overlaps(frame(spark, texts), bench).collect()}


def test_decontamination_finds_parts_and_shifted_items(spark):
    rng = random.Random(6)
    long, short = [f"a{i}" for i in range(300)], [f"b{i}" for i in range(15)]
    around = lambda words: " ".join([sentence(rng, 20), *words, sentence(rng, 20)])
    texts = [
        around(long[100:135]),
        around(long[100:104] + ["new"] + long[105:114]),  # 13 words with a replaced one among them
        around(long[100:112]),
        around(short[:7] + ["new"] + short[7:]),
        around(short[:5] + short[6:10] + short[11:]),
    ]
    assert overlaps(spark, texts, [" ".join(long), " ".join(short)]) == {(0, 0), (1, 0), (3, 1), (4, 1)}


def test_decontamination_finds_all_at_the_threshold(spark):
    rng = random.Random(7)
    items = [[f"i{n}w{k}" for k in range(n)] for n in (*range(1, 16), 20, 40)]
    texts, held = [], set()
    for i, item in enumerate(items):
        n = len(item)
        for place in range(30):
            gone = rng.sample(range(n), n * 2 // 5 if n > 5 else 0)
            words = ["new" if k in gone else word for k, word in enumerate(item)]
            held.add((len(texts), i))
            texts.append(" ".join([*["before"] * (place % 3), *words, *["after"] * (place % 2)]))
    assert overlaps(spark, texts, map(" ".join, items)) == held
    assert overlaps(spark, ["前文。漢字漢字。後文", "前文。漢字。後文"], ["漢字漢字。"]) == {(0, 0)}


def test_quality_keeps_clean_documents(spark):
    rng = random.Random(2)
    texts = [sentence(rng, 80) if i % 4 else sentence(rng, 80).upper().replace(" ", "!! ") for i in range(200)] + ODD
    docs = frame(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(100)] + [(1, None), (10**6, 0)], "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in quality.quality_scores(docs, labels).collect()}
    assert len(kept) == len(texts) and all(kept[i] == (i % 4 > 0) for i in range(200))
    assert quality.good_documents(docs, labels.limit(0)).count() == len(texts)
    assert quality.quality_scores(docs.limit(0), labels).count() == 0


def test_toxicity_ignores_swapped_identity_terms(spark):
    rng = random.Random(4)
    # Made-up labels in which "women" stands in most toxic texts; "vile" is what makes them toxic.
    texts = [(i, sentence(rng, 30) + (" vile" if i % 2 else "") + (" women" if (i % 2) == (i % 10 > 1) else " men"), i % 2) for i in range(400)]
    train = lambda penalty: toxicity.train(spark.createDataFrame(texts, "doc_id long, text string, toxic int"), penalty=penalty)
    fair, plain = train(100.0), train(0.0)
    gap = lambda w: abs(w["women"] - w["men"])
    assert gap(fair) < 0.2 * gap(plain)
    found = toxicity.toxicity_scores(frame(spark, [t for _, t, _ in texts] + ODD), fair).collect()
    assert all(r["predicted"] == r["doc_id"] % 2 for r in found if r["doc_id"] < 400)
    assert all(0 <= r["score"] <= 1 for r in found) and len(found) == 400 + len(ODD)


def test_languages(spark):
    rng = random.Random(5)
    alphabets = {"aa": "abcde", "bb": "cdefg", "cc": "éèàbc"}
    text = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(30))
    sample = [(text(v), k) for k, v in alphabets.items() for _ in range(60)]
    model = language.fit([t for t, _ in sample], [k for _, k in sample])
    held = [(text(v), k) for k, v in alphabets.items() for _ in range(20)]
    found = {r["doc_id"]: r["lang_pred"] for r in language.languages(frame(spark, [t for t, _ in held] + [None, "", "12 !"]), model).collect()}
    assert np.mean([found[i] == k for i, (_, k) in enumerate(held)]) > 0.95
    assert [found[60 + i] for i in range(3)] == ["und"] * 3
    assert language.train(frame(spark, ["a"]).limit(0)) is None


def test_token_counts(spark):
    lengths = [0, 3, 3, 5, 2000, 70000]
    histogram = token_counts.length_histogram(spark.createDataFrame([(n,) for n in [*lengths, None]], "n_tokens int"))
    assert {r["n_tokens"]: r["cut_tokens"] for r in histogram.collect()} == {n: sum(min(x, n) for x in lengths) for n in lengths}
    assert token_counts.cut_at(histogram, 100).first()[0] == sum(min(x, 100) for x in lengths)
    assert token_counts.quantile(histogram, 0.5).first()[0] == 3
    assert token_counts.length_histogram(histogram.select("n_tokens").limit(0)).count() == 0


def test_token_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED", 50)
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    texts = [*ODD, "<|endoftext|> İ don't", sentence(random.Random(6), 400_000)]
    found = token_files.read_checksums(token_files.write_token_files(frame(spark, texts), str(tmp_path / "ids"), path)).collect()
    start = 0
    for i, r in enumerate(sorted(found, key=lambda r: r["doc_id"])):
        ids = [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 1]
        assert (r["doc_id"], r["start"], r["n_tokens"]) == (i, start, len(ids))
        assert r["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


@pytest.mark.parametrize("least", [0, 2])
def test_archives(spark, tmp_path, least):
    html = ODD + ["same"] * 5
    pages = spark.createDataFrame([(i, f"http://host/{i}\nx: y", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_archives(pages.repartition(3), str(tmp_path), least)
    archive = warc.read_archives(spark, str(tmp_path))
    found = {int(r["record_id"][10:-1]): r for r in archive.collect()}
    last = {h or "": i for i, h in enumerate(html)}
    for i, h in enumerate(html):
        data = (h or "").encode()
        first = last[h or ""] if len(data) >= least else i
        assert found[i]["record_type"] == ("response" if first == i else "revisit")
        assert found[i]["refers_to"] == (None if first == i else f"<urn:page:{first}>")
        assert found[i]["payload_digest"] == "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert found[i]["payload_bytes"] == len(data)
        assert bytes(found[i]["payload"] or b"") == (data if first == i else b"")
    assert archive.where("record_type = 'revisit'").count() == sum(r["record_type"] == "revisit" for r in found.values())


def test_archived_payloads_are_read(spark, tmp_path):
    # Made-up records whose headers don't fit the payload, as if it had been damaged.
    records = [("response", 1, None, "sha1:X", 9, b"text"), ("response", 2, None, "sha1:X", 9, b""), ("revisit", 3, 1, "sha1:Y", 4, None)]
    rows = [(kind, f"<urn:page:{i}>", "u", to and f"<urn:page:{to}>", *rest) for kind, i, to, *rest in records]
    warc.read_archives(spark, str(tmp_path))
    spark.createDataFrame(rows, warc.SCHEMA).write.format("warc").mode("append").save(str(tmp_path))
    found = warc.page_records(warc.read_archives(spark, str(tmp_path)))
    digest = lambda data: base64.b32encode(hashlib.sha1(data).digest()).decode()
    assert sorted(map(tuple, found.collect())) == [(1, 4, digest(b"text"), "response", None), (2, 0, digest(b""), "response", None), (3, 4, "Y", "revisit", 1)]


def test_pipeline_tokens_can_be_decoded(spark):
    path = byte_bpe.default_vocabulary()
    tokens = corpus_pipeline.tokenize(spark, frame(spark, ODD), "")
    assert {r["doc_id"]: bytes(r["decoded"]).decode() for r in byte_bpe.decode(tokens, path).collect()} == {i: t or "" for i, t in enumerate(ODD)}


def test_quantiles_equal_a_sort(spark):
    for lengths in ([1, 2, 3, 4, 5], [3, 3, 7, 9, 9, 9, 20]):
        histogram = token_counts.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens int")).cache()
        for k in range(1, len(lengths) + 1):
            assert token_counts.quantile(histogram, k / len(lengths)).first()[0] == lengths[k - 1]
        histogram.unpersist()


def test_archives_from_elsewhere(spark, tmp_path):
    # Made-up records as other tools write them: one gzip member each, all in one member, and uncompressed.
    http = b"HTTP/1.0 200 OK\r\nX: y\r\n\r\nbody \r\n\r\n of "
    made = [
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n",
        *(
            b"WARC/1.0\r\nwarc-type:response\r\nWARC-Record-ID: <urn:x:%d>\r\nContent-Type: application/http;msgtype=response\r\n"
            b"Content-Length: %d\r\n\r\n%s%d\r\n\r\n" % (i, len(http) + 1, http, i)
            for i in range(3)
        ),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, made)))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(made)))
    (tmp_path / "c.warc").write_bytes(b"".join(made))
    found = rows(warc.read_archives(spark, str(tmp_path)).select("record_type", "record_id", "payload_bytes", "payload"))
    want = [("warcinfo", None, 3, b"abc"), *(("response", f"<urn:x:{i}>", 14, b"body \r\n\r\n of %d" % i) for i in range(3))]
    assert [(a, b, c, bytes(d)) for a, b, c, d in found] == sorted(want * 3, key=str)
    some = warc.read_archives(spark, str(tmp_path), "record_type string, record_id string").where("record_type = 'response'")
    assert some.count() == 9
    assert warc.read_archives(spark, str(tmp_path / "c.warc")).count() == 4


def test_archives_of_no_pages_and_of_negative_ids(spark, tmp_path):
    pages = spark.createDataFrame([(-5, "u", "x"), (3, "v", "x"), (-7, None, None)], "page_id long, url string, html string")
    for name, some in (("none", pages.limit(0)), ("some", pages)):
        warc.write_archives(some, str(tmp_path / name))
    assert warc.page_records(warc.read_archives(spark, str(tmp_path / "none"))).count() == 0
    found = warc.page_records(warc.read_archives(spark, str(tmp_path / "some"))).select("page_id", "record_type", "refers_to")
    assert rows(found) == sorted([(-5, "revisit", 3), (3, "response", None), (-7, "response", None)], key=str)


def test_documents_stay_out_of_their_own_prior(spark):
    """Two alike documents of a site each, of which one is labelled: the other's prior shows the label, its own doesn't."""
    text = "plain words of a text"
    docs = [(i, text if i % 2 else "!!! ### $$$ %%%", "en", f"s{i // 2}") for i in range(40)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(38)], "doc_id long, quality int")
    scores = {r["doc_id"]: r for r in quality.quality_scores(docs, labels).collect()}
    assert scores[0]["host_quality"] > scores[1]["host_quality"]  # the other one is good, and bad
    assert scores[38]["path_quality"] > scores[39]["path_quality"]


def test_whole_pipeline(spark, tmp_path):
    rng = random.Random(4)
    item = sentence(rng, 40)
    texts = [sentence(rng, 60) for _ in range(60)]
    near = texts[0].split()
    near[30] = "other"
    bad = ["!!! ### " * 30 + str(i) for i in range(20)]
    texts = [*texts, texts[1], " ".join(near), f"{sentence(rng, 10)} {item} {sentence(rng, 10)}", *bad]
    folder = tmp_path / "corpus"
    frame(spark, texts).drop("digest", "token").write.parquet(str(folder / "documents.parquet"))
    labels = [(i, int(i < 60), 0) for i in range(len(texts)) if i < 50 or i > 65]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(folder / "labels.parquet"))
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(str(folder / "benchmark.parquet"))
    kept = corpus_pipeline.run(spark, str(folder))
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(60))
    spark.read.parquet(str(folder / "documents.parquet")).limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    for name in ("labels", "benchmark"):
        spark.read.parquet(str(folder / f"{name}.parquet")).write.parquet(str(tmp_path / "none" / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
