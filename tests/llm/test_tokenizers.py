"""Pieces, aligned tokenizers and lexical search against the libraries and brute force, on small rows made up for the tests."""

import hashlib
import math
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from snapkeep.llm import lexical_search, sentence_pieces, tokenizer_alignment

SCHEMA = "doc_id long, text string, copies int, text_id int, token_ids int"
ODD = [
    None, "", " ", "  a", "\n\t ", "a", "a  b　c", "don't 'RE <s></s> <|endoftext|> <0x41>", "\x00\x1c\x85 x",
    "é 漢字 😀" * 3, "x" * 3000, "ab " * 9000, "a", "marked▁text", "▁", "tail ",
]


def frame(spark, texts):
    """Documents whose extra columns have names that the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, 2, 3) for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    made = ["".join(rng.choice("the of ab'1²é漢▁.\n  <s>") for _ in range(rng.randint(0, 40))) for _ in range(300)]
    return ODD + made + ["the same text"] * 50


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=sentence_pieces.default_model())


def test_pieces_equal_the_library(spark, texts, library):
    path = sentence_pieces.default_model()
    found = {r["doc_id"]: r for r in sentence_pieces.decode(sentence_pieces.encode(frame(spark, texts), path), path).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_eos=True)
        assert found[i]["token_ids"] == ids
        assert found[i]["decoded"] == library.decode(ids) == (text or "").replace("▁", " ")
    assert sentence_pieces.encode(frame(spark, texts).limit(0), path).count() == 0


def test_word_table_is_emptied_when_full(texts, library, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "REMEMBERED", 5)
    model = sentence_pieces.PieceModel(sentence_pieces.read_model(sentence_pieces.default_model()))
    for text in texts:
        assert model.encode([text or ""])[0].tolist() == library.encode(text or "")


def test_uncut_models_encode_whole_texts(texts, library):
    model = sentence_pieces.PieceModel(sentence_pieces.read_model(sentence_pieces.default_model()))
    strings = [t or "" for t in texts]
    expected = [list(x) for x in model.encode(strings)]
    model.cuts = False
    assert [list(x) for x in model.encode(strings)] == expected


def aligned_by_hand(text, first, second):
    """Groups and links of one text, token by token."""
    if not text:
        return [], []
    sides = []
    for ids, content in (
        (first.encode(" " + text, add_special_tokens=False).ids, tokenizer_alignment.byte_level_tokens(first.get_vocab())),
        (second.encode(text), tokenizer_alignment.piece_tokens(second)),
    ):
        place, spans = 0, []
        for i in ids:
            spans.append((place, place + len(content[i]), i))
            place += len(content[i])
        if b"".join(content[i] for i in ids) != (" " + text).encode():
            return [], []
        sides.append(spans)
    a, b = sides
    ends = sorted({y for _, y, _ in a} & {y for _, y, _ in b})
    groups = [tuple([i for x, y, i in side if low < y <= high] for side in sides) for low, high in zip([0, *ends], ends)]
    # Tokens that overlap are at most a few places apart, but comparing only neighbours would repeat the code under test.
    links = [(i, j) for x, y, i in a for u, v, j in b if max(x, u) < min(y, v)]
    return groups, links


def test_alignment_equals_brute_force(spark, texts, library, tmp_path):
    texts = [t for t in texts if not t or len(t) < 4000]
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, tokenizer_alignment.VOCABULARY))
    first.encode_special_tokens = True
    frame(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    by_hand = [aligned_by_hand(t, first, library) for t in texts]
    counts = Counter(link for _, links in by_hand for link in links)
    best = Counter()
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    found = {r["doc_id"]: tuple(r)[1:] for r in tokenizer_alignment.document_alignment(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts)
    for i, (groups, links) in enumerate(by_hand):
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        assert found[i] == (
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            len(links),
            sum(counts[link] == best[link[1]] for link in links),
            sum(counts[link] for link in links),
            hashlib.sha256(written.encode()).hexdigest() if groups else "",
        ), texts[i]


def test_pair_counts_in_parts_give_the_same_sums(spark, texts):
    pair = tokenizer_alignment.read_pair(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_alignment.VOCABULARY), sentence_pieces.default_model()
    )
    aligned = tokenizer_alignment.align(tokenizer_alignment.distinct_texts(frame(spark, texts)), pair).cache()
    counts = tokenizer_alignment.pair_counts(aligned, pair)
    whole, parts = (sorted(tokenizer_alignment.link_measures(aligned, counts, pair, most).collect()) for most in (1 << 20, 100))
    assert whole == parts
    aligned.unpersist()


def test_alignment_of_no_documents(spark, tmp_path):
    frame(spark, ["a"]).limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert tokenizer_alignment.document_alignment(spark, str(tmp_path)).count() == 0


def best_by_hand(documents, query, best=20):
    """Scores every document by the formula."""
    terms = {i: Counter(lexical_search.terms_of(t)) for i, t in documents}
    held = Counter(term for own in terms.values() for term in own)
    n_docs, n_terms = sum(map(bool, terms.values())), sum(sum(own.values()) for own in terms.values())
    scores = []
    for i, own in terms.items():
        norm = 75 + 25 * sum(own.values()) * n_docs // max(1, n_terms)
        score = sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 12 * norm))
            for t in lexical_search.terms_of(query)
            if t in own
        )
        if score:
            scores.append((-score, i))
    return [(rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:best], 1)]


@pytest.mark.parametrize("shard_bytes", [1 << 30, 20_000])
def test_search_equals_brute_force(spark, texts, shard_bytes, tmp_path):
    rng = random.Random(8)
    words = [f"w{int(rng.paretovariate(0.7)) % 3000}" for _ in range(4000)]
    made = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 400))) for _ in range(900)]
    made += [made[0]] * 300 + ["w1 " * 70_000, "W1 É é x-y", *texts]
    queries = [*made[:25], "w1 w1 w1 w2", "W1,é;É", "nowhere", "", None, "w7 " * 50 + "w8"]
    lexical_search.build_index(frame(spark, made), shard_bytes=shard_bytes).write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    asked = spark.createDataFrame(list(enumerate(queries)), "item_id int, text string")
    found = {}
    for item, *row in sorted(lexical_search.search(index, asked).collect()):
        found.setdefault(item, []).append(tuple(row))
    for item, query in enumerate(queries):
        assert found.get(item, []) == best_by_hand(list(enumerate(made)), query)


def test_search_in_rounds_and_of_nothing(spark, monkeypatch):
    docs = frame(spark, ["a b", "b c", "c d a", None])
    index = lexical_search.build_index(docs).cache()
    asked = spark.createDataFrame([("x", "a"), ("y", "b c"), ("x", "d"), (None, "c")], "item_id string, text string")
    whole = sorted(lexical_search.search(index, asked).collect(), key=str)
    monkeypatch.setattr(lexical_search, "ROUND_CHARACTERS", 1)
    assert sorted(lexical_search.search(index, asked).collect(), key=str) == whole
    assert lexical_search.search(index, asked.limit(0)).schema.simpleString() == lexical_search.search(index, asked).schema.simpleString()
    assert lexical_search.search(index, asked.limit(0)).count() == 0
    assert lexical_search.search(lexical_search.build_index(docs.limit(0)), asked).count() == 0
    index.unpersist()
