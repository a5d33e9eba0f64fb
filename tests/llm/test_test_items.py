"""Operators that compare documents with test items, or two tokenizers, against plain Python.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ctrcraft.llm import decontamination, item_blocks, lexical_search, token_alignment

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(WORD, lower)


@pytest.fixture(scope="module")
def items() -> list[tuple[int | None, str | None]]:
    """Items of many lengths, some sharing words, repeated or without words."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcé") for _ in range(rng.randint(1, 3)))
    found = [(i, " ".join(word() for _ in range(rng.randint(1, 40)))) for i in range(30)]
    found += [(30, "a " * 25), (31, found[0][1] + " " + found[1][1]), (32, None), (33, "?!"), (34, ""), (5, found[5][1]), (None, "b b a b b")]
    return found


@pytest.fixture(scope="module")
def texts(items) -> dict[int, str | None]:
    """Random words with passages of items inside, very repetitive texts, copies and odd ones."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcéABC") for _ in range(rng.randint(1, 3)))
    found: dict[int, str | None] = {}
    for i in range(80):
        w = [word() for _ in range(rng.randint(1, 150))]
        if i % 3 == 0:
            passage = (items[i % 32][1] or "").split()
            cut = rng.randint(0, max(len(passage) - 12, 0))
            w[len(w) // 2 : len(w) // 2] = passage[cut : cut + rng.randint(5, 40)]
        found[i] = rng.choice([" ", ", ", "\n"]).join(w)
    long_text = " ".join(word() for _ in range(30_000))
    return found | {80: None, 81: "", 82: "a " * 3000, 83: found[0], 84: found[3], 85: ".", 86: long_text + " " + (items[31][1] or "")}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, 1, "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, overlap int, items string").repartition(3).cache()


@pytest.fixture(scope="module")
def item_table(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").cache()


def _common(a: list[str], b: list[str]) -> int:
    """Words of the longest passage that two texts share and that holds a window of the second."""
    best, row = 0, [0] * (len(b) + 1)
    for x in a:
        row = [0] + [row[j] + 1 if x == y else 0 for j, y in enumerate(b)]
        best = max(best, *row)
    return best if best >= min(10, len(b)) else 0


def test_passages_of_items_match_all_windows(docs, item_table, items, texts):
    windows = defaultdict(set)
    for i, t in items:
        w = words(t)
        for a in range(max(len(w) - 9, min(len(w), 1))):
            windows[tuple(w[a : a + 10])].add("" if i is None else str(i))
    got = {r["row"]["doc_id"]: r["overlap"] for r in decontamination.overlaps(docs, item_table).collect()}
    hit_documents = 0
    for i, t in texts.items():
        w, hit, found = words(t), set(), set()
        for a in range(len(w)):
            for n in range(1, min(10, len(w) - a) + 1):
                if (ids := windows.get(tuple(w[a : a + n]))) is not None:
                    hit |= set(range(a, a + n))
                    found |= ids
        o = got[i]
        assert o["n_words"] == len(w)
        assert {x for s in o["spans"] for x in range(s["start"], s["end"])} == hit
        assert all(a["end"] < b["start"] for a, b in zip(o["spans"], o["spans"][1:]))
        assert o["items"] == sorted(found)
        hit_documents += bool(hit)
        if hit and len(w) < 300:
            n, at = o["longest"]["words"], o["longest"]["start"]
            assert n == max(_common(w, words(x)) for _, x in items)
            item = [words(x) for j, x in items if ("" if j is None else str(j)) == o["longest"]["item_id"]]
            start = o["longest"]["item_start"]
            assert any(x[start : start + n] == w[at : at + n] for x in item)
    assert hit_documents > 20


def test_items_in_several_blocks_give_the_same_passages(docs, item_table, monkeypatch):
    whole = {r["row"]["doc_id"]: r["overlap"] for r in decontamination.overlaps(docs, item_table).collect()}
    monkeypatch.setattr(item_blocks.item_blocks, "__defaults__", (1_000,))
    parts = {r["row"]["doc_id"]: r["overlap"] for r in decontamination.overlaps(docs, item_table).collect()}
    for i, o in whole.items():
        assert (parts[i]["spans"], parts[i]["items"]) == (o["spans"], o["items"])
        assert (parts[i]["longest"] or {"words": 0})["words"] == (o["longest"] or {"words": 0})["words"]


def test_contaminated_documents_go_and_columns_stay(docs, item_table, texts):
    long_items = item_table.where("item_id in (31)")
    kept = decontamination.uncontaminated(docs, long_items)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert 86 not in {r["doc_id"] for r in rows} and {80, 81, 85} <= {r["doc_id"] for r in rows}
    assert all((r["overlap"], r["items"]) == (1, "x") for r in rows)
    assert decontamination.uncontaminated(docs, item_table.where("false")).count() == len(texts)
    assert decontamination.uncontaminated(docs.where("false"), item_table).count() == 0


def test_best_documents_match_all_scores(docs, item_table, items, texts):
    k = 7
    terms = {i: Counter(words(t)) for i, t in texts.items()}
    docs_n, total = sum(bool(c) for c in terms.values()), sum(sum(c.values()) for c in terms.values())
    expected = Counter()
    for item, text in {(i, t) for i, t in items}:
        scores = []
        for d, counts in terms.items():
            n = sum(counts.values())
            m = 50 + (50 * n * docs_n) // total
            score = 0
            for t in set(words(text)) & set(counts):
                held = sum(t in c for c in terms.values())
                score += math.floor(1000 * math.log((2 * docs_n + 2) / (2 * held + 1))) * ((10**9 * counts[t]) // (1000 * counts[t] + 20 * m))
            if score > 0:
                scores.append((-score, d))
        expected.update((item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:k], 1))
    assert Counter(map(tuple, lexical_search.best_documents(docs, item_table, k).collect())) == expected
    assert lexical_search.best_documents(docs.where("false"), item_table).count() == 0
    assert lexical_search.best_documents(docs, item_table.where("false")).count() == 0


def test_bounds_leave_out_no_document(docs, item_table, monkeypatch):
    """Small batches raise the weakest scores early, so most nodes are left out; the results stay."""
    whole = lexical_search.best_documents(docs, item_table, 3).collect()
    monkeypatch.setattr(lexical_search, "CELLS", 1)
    monkeypatch.setattr(lexical_search, "ITEMS", 5)
    assert Counter(lexical_search.best_documents(docs, item_table, 3).collect()) == Counter(whole)


ODD_TEXTS = {
    0: "The quick brown fox's naïve café", 1: None, 2: "", 3: " leading and trailing ", 4: "two  blanks   and\n \nlines\t\tx ",
    5: "日本語のテキスト 😀😀 emoji", 6: "a literal ▁ sign", 7: "<|endoftext|> <s> <0x41> 12345 don't", 8: "x" * 3000, 9: "The quick brown fox's naïve café",
    10: " " * 500, 11: "\x00\x01 control \x1c x", 12: "non breaking   wide", 13: "word " * 5000,
}


def _plain_alignment(text, tokenizer, pieces):
    """(A ids, B ids, groups) of a text from whole encodings, or None."""
    if not text:
        return None
    a = tokenizer.encode(" " + text, add_special_tokens=False).ids
    b = pieces.encode(text)
    sizes = [len(tokenizer.id_to_token(i)) for i in a]
    data = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [pieces.id_to_piece(i)]]
    if b"".join(data) != (" " + text).encode():
        return None
    found, i, k, at_a, at_b, first = [], 0, 0, 0, 0, (0, 0)
    while i < len(a) or k < len(b):
        if at_a <= at_b:
            at_a, i = at_a + sizes[i], i + 1
        else:
            at_b, k = at_b + len(data[k]), k + 1
        if at_a == at_b:
            found.append((a[first[0] : i], b[first[1] : k]))
            first = (i, k)
    return a, b, found


def test_aligned_tokens_match_whole_encodings(spark, texts):
    folder = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, n) for n in (token_alignment.BYTE_VOCABULARY, token_alignment.PIECE_VOCABULARY)]
    tokenizer, pieces = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")), SentencePieceProcessor(model_file=paths[1])
    tokenizer.encode_special_tokens = True
    rows = ODD_TEXTS | {100 + i: t for i, t in texts.items()}
    plain = {i: _plain_alignment(t, tokenizer, pieces) for i, t in rows.items()}
    links = {i: Counter((x, y) for g in (p[2] if p else []) for x in g[0] for y in g[1]) for i, p in plain.items()}
    held = Counter(pair for c in links.values() for pair in c)
    most = defaultdict(int)
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    expected = set()
    for i, p in plain.items():
        if p is None:
            expected.add((i, 0, 0, 0, 0, 0, 0, ""))
            continue
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in p[2])
        best = sum(n for (x, y), n in links[i].items() if held[x, y] == most[x])
        expected.add((
            i, len(p[0]), len(p[1]), len(p[2]), sum(links[i].values()), best, sum(held[q] * n for q, n in links[i].items()),
            hashlib.sha256(text.encode()).hexdigest(),
        ))
    docs = spark.createDataFrame([(i, t, 5) for i, t in rows.items()], "doc_id long, text string, pairs int")
    got = token_alignment.aligned_documents(docs, *paths)
    assert set(map(tuple, got.collect())) == expected
    assert sum(p is not None for p in plain.values()) > 80
    assert token_alignment.aligned_documents(docs.where("false"), *paths).count() == 0


def test_rare_pairs_are_counted_like_frequent_ones(spark, monkeypatch):
    rows = spark.createDataFrame(
        [(0, [token_alignment.PAIR + 1, token_alignment.PAIR + 2], [2, 1]), (1, [token_alignment.PAIR + 1], [3]), (2, [5], [1])],
        "row long, pairs array<long>, times array<long>",
    )
    expected = {(0, 2, 5), (1, 3, 6), (2, 1, 1)}
    assert set(map(tuple, token_alignment.link_strength(rows).collect())) == expected
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", 1)
    assert set(map(tuple, token_alignment.link_strength(rows).collect())) == expected


def test_groups_are_the_smallest_with_common_ends():
    rng = random.Random(1)
    for _ in range(300):
        end = rng.randint(1, 60)
        a, b = (sorted({*rng.sample(range(1, end + 1), rng.randint(0, end - 1)), end}) for _ in range(2))
        in_a, in_b = token_alignment.common_ends(np.array(a), np.array(b))
        assert [a[i] for i in in_a] == [b[i] for i in in_b] == sorted(set(a) & set(b))
