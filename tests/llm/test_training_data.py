"""Training-data operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from lantern.llm import ngram_join, secrets, storage
from lantern.llm import tokenizer as tokenizer_module
from lantern.llm.automata import Automaton, shape
from lantern.llm.decontamination import benchmark_matches
from lantern.llm.exact_copies import exact_copies
from lantern.llm.licenses import FOLD, detections, license_statements
from lantern.llm.ngram_join import near_duplicates
from lantern.llm.packing import packed
from lantern.llm.page_text import main_text, page_texts
from lantern.llm.quality import PositiveUnlabelled, document_quality, fit_quality, in_held_out_fold, quality_scores
from lantern.llm.repeats import without_repeats
from lantern.llm.secrets import secret_report
from lantern.llm.token_counts import token_counts
from lantern.llm.tokenizer import TokenizerFile
from lantern.session import new_work_dir

ROWS = "doc_id long, text string, source string, n string, node string, name string, at string"


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Invented texts: copies, near copies, shared passages, blanks, nulls and repeated rows."""
    rng = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    prose = lambda n: [rng.choice(words) for _ in range(n)]
    base, passage = prose(300), prose(70)
    found = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "ONE"), (6, "É a b c"), (7, "é a b c"), (8, "x" * 5000), (9, "X" * 5000)]
    for k in range(10, 40):
        near = list(base)
        for _ in range(k % 7):
            near[rng.randrange(300)] = "changed"
        found.append((k, " ".join(near)))
    found += [(k, " ".join(prose(40) + passage + prose(30))) for k in range(40, 50)] + [(50, " ".join(prose(20_000))), (4, "one")]
    return [(k, text, None if k % 5 == 0 else f"s{k % 3}", "a", "b", "c", "d") for k, text in found]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, ROWS).repartition(5)


@pytest.fixture(scope="module")
def tokenizer() -> TokenizerFile:
    return TokenizerFile(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), by_word=True)


def lowered(text: str | None) -> bytes:
    return (text or "").encode().lower()


def test_exact_copies(docs, texts):
    groups: dict[bytes, list[int]] = {}
    for k, text, *_ in texts:
        groups.setdefault(lowered(text), []).append(k)
    wanted = sorted((k, max(v), len(v), k == max(v), hashlib.sha256(text).hexdigest()) for text, v in groups.items() for k in v)
    assert sorted(map(tuple, exact_copies(docs).collect())) == wanted


@pytest.mark.parametrize("values", [0, 500, 2_000_000])
def test_near_duplicates(docs, texts, monkeypatch, values):
    # tables of up to so many values are broadcast: none, few or all
    monkeypatch.setattr(storage, "MAX_BROADCAST_VALUES", values)
    sets = []
    for k, text, *_ in texts:
        words = lowered(text).split()
        sets.append((k, {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()))
    group = {k: k for k, _ in sets}
    for _ in sets:
        for a, x in sets:
            for b, y in sets:
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    wanted = sorted((k, len(x), group[k]) for k, x in sets)
    assert sorted(map(tuple, near_duplicates(docs).collect())) == wanted


def test_ngrams_of_pairs_are_shuffled_once(spark, monkeypatch):
    monkeypatch.setattr(storage, "MAX_BROADCAST_VALUES", 20)
    words = [f"w{k}" for k in range(300)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:200])), (3, "other")], "doc_id long, text string")
    owners = docs.mapInArrow(ngram_join._sizes(5), "doc_id long, n long, node long")
    nodes = {x.doc_id: x.node for x in owners.collect()}
    a, b = sorted([nodes[1], nodes[2]])
    found = ngram_join._overlaps(docs, owners, spark.createDataFrame([(a, b)], "a long, b long"), 5, 0, 3)
    assert found.first().both == 196
    # both sides of the pairs, and the counts of the fragments
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 3


def test_repeated_passages(docs, texts):
    words = [(k, (text or "").split()) for k, text, *_ in texts]
    first: dict[tuple, int] = {}
    for k, text in words:
        for i in range(len(text) - 49):
            first[tuple(text[i : i + 50])] = min(k, first.get(tuple(text[i : i + 50]), k))
    wanted = []
    for k, text in words:
        gone = {j for i in range(len(text) - 49) if first[tuple(text[i : i + 50])] < k for j in range(i, i + 50)}
        wanted.append((k, len(text), len(gone), " ".join(x for i, x in enumerate(text) if i not in gone)))
    assert sorted(map(tuple, without_repeats(docs).collect())) == sorted(wanted)


def test_token_counts_are_cached(spark, docs, texts, tokenizer):
    library = Tokenizer.from_str(tokenizer.content.decode())
    cache = new_work_dir(spark, "test-cache")
    wanted = sorted((k, len((text or "").encode()), n := len(library.encode(text or "", add_special_tokens=False).ids), n > 2048) for k, text, *_ in texts)
    assert sorted(map(tuple, token_counts(docs, tokenizer, cache).collect())) == wanted
    stored = spark.read.parquet(cache).count()
    assert sorted(map(tuple, token_counts(docs, tokenizer, cache).collect())) == wanted
    assert spark.read.parquet(cache).count() == stored


def test_remembered_words_take_little_memory(tokenizer, monkeypatch):
    library = Tokenizer.from_str(tokenizer.content.decode())
    encoder = tokenizer_module.WordEncoder(tokenizer)

    def encoded(texts: list[str]) -> list[list[int]]:
        data = [x.encode() for x in texts]
        return [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))]

    plain = lambda texts: [library.encode(x, add_special_tokens=False).ids for x in texts]
    encoded(["one"])
    texts = [" ".join(f"word{k:x}" for k in range(a, a + 1000)) for a in range(0, 20_000, 1000)]
    tracemalloc.start()
    encoded(texts)
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 80 * 20_000
    monkeypatch.setattr(tokenizer_module, "MAX_CACHED_WORDS", 3000)
    for some in (texts[:2], texts[3:5] + ["", texts[0]], texts[1:4], [""], ["new words, é\x01 here"] + texts[::-1]):
        assert encoded(some) == plain(some)


def test_packing_is_gapless_and_whole(docs, texts, tokenizer):
    library = Tokenizer.from_str(tokenizer.content.decode())
    ids = {k: [*library.encode(text or "", add_special_tokens=False).ids, 2] for k, text, *_ in texts}
    pieces = packed(docs, tokenizer).collect()
    assert all(x.ids_crc32 == zlib.crc32(np.array(ids[x.doc_id][x.start : x.start + x.length], "<u4").tobytes()) for x in pieces)
    assert sum(x.length for x in pieces) == sum(len(ids[k]) for k, *_ in texts)
    sequences: dict[int, int] = {}
    for x in sorted(pieces, key=lambda x: (x.sequence_id, x.offset)):
        assert x.offset == sequences.get(x.sequence_id, 0)
        sequences[x.sequence_id] = x.offset + x.length
    assert all(n <= 4096 and n & (n - 1) == 0 for n in sequences.values())


def shares_by_sequence(rows: list[tuple], pieces: list) -> dict[int, Counter]:
    source = {k: name for k, _, name in rows}
    held: dict[int, Counter] = {}
    for x in pieces:
        held.setdefault(x.sequence_id, Counter())[source[x.doc_id]] += x.length
    return held


def test_every_packed_sequence_holds_every_source(spark, tokenizer):
    rows = [(k, "some words of text " * (5 + k % 7), f"s{k % 20}") for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    held = shares_by_sequence(rows, packed(docs, tokenizer, window=256).collect())
    total = sum(held.values(), Counter())
    full = [x for x in held.values() if x.total() == 256]
    assert len(full) == total.total() // 256
    assert all(abs(x[name] - 256 * n / total.total()) <= 1 for x in full for name, n in total.items())
    held = shares_by_sequence(rows, packed(docs, tokenizer, window=256, shares={"s0": 0.25, "s1": 0.5}).collect())
    assert (held[0]["s0"], held[0]["s1"], len(held[0])) == (64, 128, 20)
    assert sum(held.values(), Counter()) == total


def test_small_sources_are_spread_over_the_sequences(spark, tokenizer):
    rows = [(k, "some words of text", f"s{k // 8}") for k in range(4000)]
    pieces = packed(spark.createDataFrame(rows, "doc_id long, text string, source string"), tokenizer, window=256).collect()
    half = sum(x.length for x in pieces) // 512
    early = Counter(x.doc_id // 8 for x in pieces if x.start == 0 and x.sequence_id < half)
    assert {early[k] for k in range(500)} <= {3, 4, 5}


def test_benchmark_items_are_found_with_edits(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards brew strong coffee in the tower"
    rows = [(1, f"so: {item.upper()}!"), (2, f"é {item.replace('wizards', 'wizard')} end"), (3, item[:40]), (4, None), (5, "")]
    found = benchmark_matches(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string"))
    assert sorted((x.doc_id, x.item_id, x.edits) for x in found.collect()) == [(1, 7, 0), (2, 7, 1)]
    found = benchmark_matches(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(None, item)], "item_id long, text string"))
    assert sorted((x.doc_id, x.item_id, x.edits) for x in found.collect()) == [(1, None, 0), (2, None, 1)]


def test_licenses(spark):
    rows = [(1, "Released under the MIT License. CC-BY-NC"), (2, None), (3, "GNU General Public License, version 3"), (4, "no terms here")]
    found = {x.doc_id: (x.n_words, x.n_base, x.first_word, x.last_word, x.base_labels, x.labels) for x in license_statements(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (8, 2, 1, 5, "cc-by-nc,mit", "cc-by-nc,mit"), 2: (0, 0, None, None, "", ""), 3: (6, 0, None, None, "", "gpl-3"), 4: (3, 0, None, None, "", "")}


def test_lists_of_licenses(spark):
    rows = [(1, "BSD License, Apache 2.0"), (2, "MIT License, Apache 2.0"), (3, "Apache License 2.0"), (4, "GNU GPL v2"), (5, "GNU Library General Public License version 2"), (6, "Mozilla Public License 2.0")]
    found = {x.doc_id: x.labels for x in license_statements(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: "apache-2,bsd", 2: "apache-2,mit", 3: "apache-2", 4: "gpl-2", 5: "lgpl", 6: "mpl-2"}


def test_secrets(spark):
    # invented credentials
    rows = [(1, 'é token = "0123456789abcdef0123"'), (2, "password: short"), (3, None), (4, "AKIA" + "A1" * 8), (5, "token:secret:longenoughvalue")]
    found = {x.doc_id: (x.n_assign, x.n_access, x.n_hex, x.spans) for x in secret_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (1, 0, 1, "assign:2:31,hex:11:31"), 2: (0, 0, 0, ""), 3: (0, 0, 0, ""), 4: (0, 1, 0, "access:0:20"), 5: (0, 0, 0, "")}


def test_many_unlabelled_secrets_are_found(spark):
    rng = random.Random(4)
    # invented keys of 14 characters: a few behind a label, many without one
    key = lambda: "".join(rng.choice("ABCDEFGHJKLMNPQRSTUVWXYZ") + rng.choice("0123456789") for _ in range(7))
    rows = [(k, f"token={key()} considerably misunderstanding") for k in range(60)] + [(k, f"see {key()} notwithstanding considerably") for k in range(60, 1060)]
    found = {x.doc_id: x.spans for x in secret_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(found[k] == "learned:4:18" for k in range(60, 1060)) >= 950
    assert all(found[k] == "assign:0:20" for k in range(60))


def test_long_words_are_no_secrets_without_a_model_of_ordinary_text(spark):
    # invented credentials
    rows = [(k, f"token=abcdefghij{'klmnopqrst'[k]}xyz") for k in range(9)] + [(9, "considerably"), (10, "misunderstanding")]
    found = {x.doc_id: x.spans for x in secret_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[9] == found[10] == "" and found[0] == "assign:0:20"


def test_secrets_stand_where_the_patterns_match_whole_texts(spark):
    rng = random.Random(5)
    # invented credentials, in texts put together at random
    parts = ["é", "漢字", " ", "\n", ".", "AKIA", "AKIAB7C8D9E0F1G2H3", "0123456789abcdef", "beef", "Token", "API_key", "passwd", ": ", '="', "a.b.c.d.e.f.g", "longenoughvalue", "ſecret=", "-_/+="]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)]
    expected = []
    for text in texts:
        found = [("assign", *m.span(), m[2]) for m in secrets.ASSIGN.finditer(text) if len(m[2]) >= 12]
        found += [(kind, *m.span(), m[0]) for kind, x in (("access", secrets.ACCESS), ("hex", secrets.HEX)) for m in x.finditer(text)]
        expected.append(sorted(found, key=lambda x: (x[1], secrets.KINDS.index(x[0]))))
    rows = {x.doc_id: x for x in secrets.secret_spans(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()}
    assert [[tuple(x) for x in rows[i].base] for i in range(len(texts))] == expected
    assert sum(map(len, expected)) > 1000
    learned = [(x.value, texts[i][x.start : x.end]) for i in range(len(texts)) for x in rows[i].rest]
    assert learned and all(a == b for a, b in learned)


def test_texts_of_one_shape_score_alike():
    model = Automaton(["ab12-XY", "cd34-QR", "ef5"])
    assert shape("ag7-Qé") == "fz0-Zé"
    for text in ("ab12-XY", "ag7-Qé", "é", ""):
        assert model.score(text) == model.score(shape(text))
    # behind a step that no example takes, every character counts alike
    assert 2 * model.score("é0") - model.score("é") == pytest.approx(math.log(0.01))


def test_automaton_prefers_its_own_format():
    rng = random.Random(3)
    # invented keys: two letters, then digits
    keys = ["KX" + "".join(rng.choice("0123456789") for _ in range(14)) for _ in range(300)]
    model = Automaton(keys[:200])
    assert min(map(model.score, keys[200:])) > model.score("anordinaryword") + 1


def test_main_text():
    page = "<body><nav>Menu</nav><article><h1>A &amp; B</h1><p><b>Long   text\nof some length<br><p>Be.</p><aside>No</aside></article><div class='comments'><p>Me too</div><footer>(c)</footer>"
    assert main_text(page) == "A & B\n\nLong text of some length\n\nBe."


def test_main_text_of_nested_divs():
    line = "An ordinary sentence of the text, long enough to count. " * 3
    page = f"<body><div><a>Home</a> <a>News</a></div><div id='content'><p>First. {line}</p><div>{f'<p>{line}</p>' * 12}</div><div><p>{line}</p><p>Last.</p></div></div><div>(c) <a>us</a></div>"
    assert main_text(page).split("\n\n") == [f"First. {line}".strip(), *[line.strip()] * 13, "Last."]


def test_ids_made_from_titles_are_no_page_parts():
    line = "An ordinary sentence of the text, long enough to count. " * 3
    inner = f"<h2 id='social-impact'>Impact</h2><p>{line}</p><section id='related-work'><p>{line}</p></section><h2 id='comments'>Comments</h2>"
    wanted = ["Impact", line.strip(), line.strip(), "Comments"]
    for tag in ("article", "div"):
        assert main_text(f"<{tag}>{inner}<div class='related-posts'><p>{line}</p></div></{tag}>").split("\n\n") == wanted


@pytest.mark.parametrize("part", ["section id='comments'", "div class='notice'", "div role='alert'", "div class='ad-box'", "ol class='commentlist'", "div id='newsletter'", "ul id='related'"])
def test_comments_and_notices_are_left_out(part):
    line = "An ordinary sentence of the text, long enough to count. " * 3
    other = f"<{part}><p>Someone else wrote this, which is long enough to count as well.</p></{part.split()[0]}>"
    for tag in ("article", "main"):
        assert main_text(f"<{tag}><p>{line}</p>{other}<p>{line}</p></{tag}>").split("\n\n") == [line.strip()] * 2


def test_a_part_named_after_its_own_title_stays():
    line = "An ordinary sentence of the text, long enough to count. " * 3
    assert main_text(f"<article><p>{line}</p><section id='newsletter'><h2>Newsletter</h2><p>{line}</p></section></article>").count("ordinary") == 6


def test_odd_pages(spark):
    rows = spark.createDataFrame([(1, "u", None), (2, None, ""), (3, "u", "<p")], "page_id long, url string, html string")
    assert [x.n_chars for x in page_texts(rows).orderBy("page_id").collect()][:2] == [0, 0]


def test_quality_on_held_out_documents(spark):
    tables = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    scored = document_quality(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").where("held_out")
    assert scored.where("predicted = quality").count() >= 0.95 * scored.count()


def test_quality_is_learned_from_trusted_texts_alone(spark):
    tables = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    docs, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    model = fit_quality(docs.where(~in_held_out_fold()), labels.where("quality = 1").where(~in_held_out_fold()))
    scored = quality_scores(docs, model).join(labels, "doc_id").where(in_held_out_fold())
    assert scored.where("(score >= 0.5) = (quality = 1)").count() >= 0.95 * scored.count()
    # labels of bad texts play no part
    other = fit_quality(docs.where(~in_held_out_fold()), labels.where(~in_held_out_fold()))
    first, second = ([x.score for x in quality_scores(docs.where("doc_id < 100"), x).orderBy("doc_id").collect()] for x in (model, other))
    assert np.allclose(first, second, atol=1e-3)


@pytest.mark.parametrize(("text", "label"), [
    ("SPDX-License-Identifier: MIT", "mit"), ("License: MIT", "mit"), ("under an MIT licence", "mit"), ("CC Attribution-ShareAlike 4.0", "cc-by-sa"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "mit"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted", "bsd"),
    ("BSD License, Apache 2.0", "apache-2,bsd"), ("SPDX-License-Identifier: BSL-1.0", "boost-1"), ("A mit on her hand, no license.", ""),
])
def test_license_names_and_texts(text, label):
    words = b" " + b" ".join(text.encode().translate(FOLD).split()) + b" "
    assert ",".join(sorted({x[0] for x in detections(words)})) == label


def test_empty_tables(spark, docs, tokenizer):
    none = docs.limit(0)
    for run in (exact_copies, near_duplicates, without_repeats, license_statements, secret_report, lambda x: packed(x, tokenizer), lambda x: quality_scores(x, None)):
        assert run(none).count() == 0
    assert PositiveUnlabelled(np.ones((3, 2)), np.array([[1.0, 1], [0, 0]]), 0.5).score(np.ones((1, 2)))[0] > 0.5
