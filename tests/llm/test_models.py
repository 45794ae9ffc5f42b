"""Classifier, packing, nearest neighbours and subword codec."""

import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tenantflow.llm import nearest_neighbours as nn
from tenantflow.llm import packing, quality_classifier, subword_codec
from tests.llm.conftest import ODD, words

BPE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def test_classifier_separates_held_out_texts(spark, make_docs):
    rng = random.Random(1)
    good = lambda i: " ".join(rng.choice(["the", "house", "stands", "near", "a", "river", f"n{i}"]) + rng.choice(["", "", ".", ","]) for _ in range(60))
    bad = lambda i: rng.choice([f"spam{i} " * 60, "BUY!! NOW!! " * 30, "x### y$$$ " * 30])
    rows = [(i, bad(i) if i % 5 == 0 else good(i)) for i in range(600)]
    docs = make_docs(rows)
    labels = spark.createDataFrame([(i, int(i % 5 != 0)) for i in range(300)], "doc_id long, quality int")
    model = quality_classifier.train(docs, labels)
    scores = {r.doc_id: r.predicted for r in quality_classifier.score(docs, model).where("doc_id >= 300").collect()}
    assert np.mean([scores[i] == int(i % 5 != 0) for i in scores]) > 0.97
    odd = quality_classifier.score(make_docs(ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    untrained = quality_classifier.train(docs, labels.limit(0))
    assert quality_classifier.keep_good(docs, untrained).count() == len(rows)


def test_packing_keeps_every_token(make_docs):
    texts = [t for _, t in ODD] + [words(i, i % 300) for i in range(400)] + ["a  b \n c\n\n d ", "don't  'll", "x<|endoftext|>y"]
    tokenizer = Tokenizer.from_file(BPE)
    want = [tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    rows = packing.pack_documents(make_docs(list(enumerate(texts))).coalesce(2), BPE).withColumn("crc", F.crc32("ids")).collect()
    by_doc, by_sequence = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(by_doc.setdefault(r.doc_id, [])) and r.crc == zlib.crc32(r.ids)
        by_doc[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert [by_doc[i] for i in range(len(texts))] == want
    for places in by_sequence.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert len(by_sequence) <= sum(map(len, want)) / 1024 + 3


def test_packing_respects_every_limit():
    for rule in ("norm", "dot"):
        limits = packing.Limits(tokens=100, documents=4, cost=4000, weights=(1, 1, 1), rule=rule)
        lengths = np.random.default_rng(0).integers(1, 60, 500)
        sequence, offset = packing.Packer(limits, 0).place(lengths)
        for s in np.unique(sequence):
            own = lengths[sequence == s]
            assert own.sum() <= 100 and len(own) <= 4 and (own ** 2).sum() <= 4000


def test_nearest_neighbours_recall_and_ties(spark):
    rng = np.random.default_rng(2)
    x = np.concatenate([rng.normal(size=(1500, 16)) + 3 * rng.normal(size=(30, 16)).repeat(50, 0), np.ones((500, 16))]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (9005, [1.0]), (9006, [float("inf")] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    vectors, width = nn.usable_vectors(table)
    assert (vectors.count(), width) == (2000, 16)
    found = nn.nearest_neighbours(vectors, vectors.where("id % 20 = 0"), params=nn.IndexParams(list_size=100, block=150)).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, 2000, 20):
        d = np.sqrt(((x.astype(float) - x[q]) ** 2).sum(1))
        d[q] = np.inf
        best = np.lexsort((np.arange(2000), d))[:10]
        hits += len(set(best) & set(got[q]))
        if q >= 1500:  # equal vectors: the smallest ids, in order
            assert got[q] == best.tolist()
    assert hits >= 0.9 * 1000
    assert nn.nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0
    assert nn.nearest_neighbours(vectors.where("id < 3"), vectors.where("id = 0")).count() == 2


def test_recall_holds_where_few_lists_are_a_small_share(spark):
    x = np.random.default_rng(6).normal(size=(12_000, 24)).astype(np.float32)
    vectors, _ = nn.usable_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>"))
    found = nn.nearest_neighbours(vectors, vectors.where("id % 60 = 0"), params=nn.IndexParams(list_size=12)).collect()
    hits = 0
    for q in range(0, 12_000, 60):
        d = ((x.astype(float) - x[q]) ** 2).sum(1)
        d[q] = np.inf
        hits += len(set(np.argsort(d)[:10].tolist()) & {r.vec_id for r in found if r.query_id == q})
    assert hits >= 0.9 * 2000


def test_centre_graph_finds_the_near_centres_without_seeing_all():
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(3000, 8)).astype(np.float32)
    x, graph = rng.normal(size=(50, 8)).astype(np.float32), nn.CentreGraph.build(centres)
    d = np.sqrt(((x[:, None].astype(float) - centres) ** 2).sum(2))
    within = d <= 1.2 * np.sort(d, 1)[:, 7:8]
    found = np.zeros(d.shape, bool)
    found[graph.search(x, 1.2, 8)] = True
    # The walk is approximate: where it misses one of the eight nearest, it reaches a little further.
    assert (found != within).sum() <= 0.03 * within.sum()
    assert np.isfinite(graph._walk(x, 1.0, 1)).mean() < 0.5
    assert (np.bincount(graph.search(x, 1.5, 1, most=4)[0]) <= 4).all()


def test_a_vector_that_very_many_ask_is_dealt_out_with_its_queries(spark):
    x = np.concatenate([np.ones((700, 4)), np.random.default_rng(1).normal(size=(300, 4))])
    vectors, _ = nn.usable_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>"))
    found = nn.nearest_neighbours(vectors, vectors, k=2, params=nn.IndexParams(list_size=100, block=90)).where("query_id < 700").collect()
    assert len(found) == 1400
    for r in found:
        assert r.score == 0 and r.vec_id == [i for i in (0, 1, 2) if i != r.query_id][r.rank - 1]


def test_subwords_decode_to_the_same_text(make_docs):
    texts = [t for _, t in ODD] + ["▁ literal  blank\n\n ", "a" * 3000, "日本語 text", "ab" * 100 + " c"]
    encoded = subword_codec.encode(make_docs(list(enumerate(texts))), PIECES)
    for r in subword_codec.decode(encoded, PIECES).collect():
        assert r.text == (texts[r.doc_id] or "")


def test_a_long_text_has_the_same_ids_through_a_small_window():
    voc = subword_codec.Vocabulary.load(PIECES)
    texts = [" ".join(f"Word{i * 7919 % 997} says: ünï {i}." for i in range(400)), None, "x" * 9000 + " end", "▁▁ a", "", " "]
    whole, ends = subword_codec.encode_texts(texts, voc)
    for window in (1, 50, 4097):
        ids, own_ends = subword_codec.encode_texts(texts, voc, window)
        assert ids.tolist() == whole.tolist() and own_ends.tolist() == ends.tolist()
        assert max(map(len, subword_codec.windows(texts[0], voc, window))) <= window + 4096  # one step further at most
        assert "".join(subword_codec.windows(texts[2], voc, window)) == texts[2]


def test_subword_ids_are_those_of_sentencepiece():
    voc, known = subword_codec.Vocabulary.load(PIECES), SentencePieceProcessor(model_file=PIECES)
    rng = random.Random(8)
    texts = ["Abstraction of statistics, internationalisation.", "a" * 200, "  two  blanks\n\tand a tab", "日本語 é😀 ü", "x = {'a': [1, 22, 333]}"]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randint(1, 150))) for letters in ("station", "ab ", "etaoin shrdlu", "aA1._-") for _ in range(50)]
    ids, ends = subword_codec.encode_texts(texts, voc)
    for text, a, b in zip(texts, ends, ends[1:]):
        assert ids[a:b].tolist() == known.encode(text), text


def test_stream_finds_paths_as_good_as_the_whole_search():
    voc = subword_codec.Vocabulary.load(PIECES)
    cost = dict(zip(voc.ids.tolist(), voc.costs))
    rng = random.Random(3)
    for _ in range(40):
        text = "".join(rng.choice("station") for _ in range(rng.randint(49, 120)))
        codes = np.array([ord(c) for c in text], np.uint32)
        whole, _ = subword_codec._search_equal(codes, subword_codec.prefix_hash(codes), np.array([0]), len(codes), voc)
        stream = subword_codec.search_stream(codes, voc)
        assert whole.tolist() == stream.tolist()
        assert abs(sum(cost[i] for i in whole) - sum(cost[i] for i in stream)) < 1e-6
