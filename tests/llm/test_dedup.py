"""Line, passage, string and near-duplicate removal against brute force."""

import random

from tenantflow.llm import line_dedup, near_duplicates, substring_dedup, substring_index
from tests.llm.conftest import ODD, words

NOTE = "All rights reserved by the owners of this site"


def texts(df):
    return {r.doc_id: r.text for r in df.collect()}


def test_boilerplate_stays_in_its_first_document(make_docs):
    rows = [(i, f"{words(i * 100, 12)}\n{NOTE.upper() if i % 2 else NOTE}\n \nok", f"site{i}") for i in range(15)]
    rows += [(100 + i, f"{words(9000, 12)}\n{words(9100 + 20 * i, 9)}", f"site{i % 3}") for i in range(30)]
    got = texts(line_dedup.remove_boilerplate(make_docs(rows)))
    for i, text, _ in rows:
        lines = text.split("\n")
        assert got[i] == ("\n".join([lines[0], " "]) if 0 < i < 100 else text)


def test_lines_near_the_threshold_are_counted_exactly(make_docs):
    rows = [(100 * n + i, words(n * 50, 8), f"site{i}") for n in (8, 9, 10, 11, 12) for i in range(n)]
    found = line_dedup.boilerplate_lines(make_docs(rows)).collect()
    assert sorted(r.sites for r in found) == [10, 11, 12]


def test_odd_rows_pass_all_operators(make_docs):
    docs = make_docs(ODD)
    assert line_dedup.remove_boilerplate(docs).count() == len(ODD)
    assert substring_dedup.remove_repeats(docs).count() == len(ODD)
    assert substring_index.remove_repeated_bytes(docs).columns == docs.columns
    assert near_duplicates.similar_documents(docs).count() == 6
    kept = near_duplicates.keep_one_per_class(docs)
    assert kept.columns == docs.columns and kept.count() == len(ODD) - 1  # one row is there twice
    empty = docs.limit(0)
    for f in (line_dedup.remove_boilerplate, substring_dedup.remove_repeats, substring_index.repeated_bytes, near_duplicates.similar_documents):
        assert f(empty).count() == 0


def test_repeated_passages(make_docs):
    shared = ". ".join(words(500 + 20 * k, 12).capitalize() for k in range(5)) + "."
    rows = [(1, "Start of one text here. " + shared + " And this is how it ends."), (2, words(0, 9) + ". " + shared + "\n" + words(50, 9)),
            (3, words(200, 40)), (4, None)]
    out = {r.doc_id: r for r in substring_dedup.remove_repeats(make_docs(rows)).collect()}
    assert out[1].text == rows[0][1] and out[3].text == rows[2][1] and out[4].text is None
    assert out[2].text == words(0, 9) + ". " + words(50, 9)
    assert "".join(rows[1][1][s.start:s.end] for s in out[2].removed_spans) == shared + "\n"


def test_repeated_lines_go_whatever_follows(make_docs):
    line, short = "Dear all. " + words(700, 12) + ".", "Tel one\nFax two\n\nRoom b\nleft"
    rows = [(1, f"{line}\nOne end.\n{words(0, 9)}\n{short}\n{words(20, 9)}"), (2, f"{words(40, 9)}\n{line}\nAnother.\n{short}\nNew"),
            (3, f"{short}\n{words(60, 9)}"), (4, "so it goes\n" * 5)]
    out = {r.doc_id: r for r in substring_dedup.remove_repeats(make_docs(rows)).collect()}
    assert out[1].text == rows[0][1]
    assert out[2].text == f"{words(40, 9)}\nAnother.\nNew"
    assert out[3].text == words(60, 9)
    assert out[4].text.startswith("so it goes\n")
    for i, text in rows:
        spans = out[i].removed_spans
        assert all(a.end <= b.start for a, b in zip(spans, spans[1:]))
        assert len(text) - sum(s.end - s.start for s in spans) == len(out[i].text)


def test_rows_that_share_or_lack_an_id_lose_only_what_is_repeated(make_docs):
    shared, own = words(800, 12), [words(2000 + 100 * i, 12) for i in range(6)]
    ids = [1, 7, 7, None, None, None]
    rows = [(i, f"{text}\n{shared}") for i, text in zip(ids, own)] + [(7, f"{own[1]}\n{shared}"), (None, shared)]
    got = [r.text for r in substring_dedup.remove_repeats(make_docs(rows)).collect()]
    assert sorted(got) == sorted([f"{own[0]}\n{shared}", *(f"{t}\n" for t in own[1:]), "", ""])


def test_near_copies_are_dropped_row_by_row(make_docs):
    base = words(0, 60)
    rows = [(5, base), (3, base + " end"), (3, words(5000, 60)), (None, base), (None, words(7000, 60)), (None, None), (3, words(5000, 60))]
    kept = near_duplicates.keep_one_per_class(make_docs(rows)).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == sorted(
        [(3, base + " end"), (3, words(5000, 60)), (0, words(7000, 60)), (0, "")])


def brute_repeats(rows):
    first, out = {}, {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = [False] * len(data)
        for p in range(len(data) - 49):
            if first.setdefault(data[p:p + 50], i) < i:
                gone[p:p + 50] = [True] * 50
        out[i] = bytes(b for b, g in zip(data, gone) if not g)
    return out


def test_repeated_bytes_match_brute_force(make_docs):
    rng = random.Random(4)
    pool = ["".join(rng.choice("abé ") for _ in range(rng.randint(40, 160))) for _ in range(12)]
    rows = [(i, "".join(rng.choice(pool)[rng.randint(0, 30):] for _ in range(rng.randint(0, 8)))) for i in range(60)]
    rows += [(60, "z" * 300), (61, "z" * 120 + "y"), (62, None), (63, "ab" * 25), (64, "ab" * 25), (65, "q" * 49), (66, "q" * 49)]
    found = substring_index.repeated_bytes(make_docs(rows), block_bytes=3000).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == brute_repeats(rows)
    assert all(a.end < b.start for r in found for a, b in zip(r.spans, r.spans[1:]))


def test_similar_documents_match_brute_force(make_docs):
    rng = random.Random(5)
    rows, base = [], [words(1000 * k, 60).split() for k in range(6)]
    for i in range(80):
        text = list(rng.choice(base))
        for _ in range(rng.randint(0, 4)):
            text[rng.randrange(60)] = f"new{rng.random()}"
        rows.append((i, " ".join(text)))
    sets = {i: {tuple(t.split()[k:k + 5]) for k in range(56)} for i, t in rows}
    links = {i: {j for j in sets if i != j and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    smallest = {i: i for i in sets}
    for _ in sets:
        smallest = {i: min([smallest[i], *(smallest[j] for j in links[i])]) for i in sets}
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.similar_documents(make_docs(rows)).collect()}
    assert got == {i: (smallest[i], len(links[i])) for i in sets}


def test_large_groups_are_compared_in_blocks(make_docs, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    rows = [(i, words(0, 60) + f" end{i}") for i in range(70)]
    got = near_duplicates.similar_documents(make_docs(rows)).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, 69)}
