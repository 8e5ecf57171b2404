"""Token alignment against a plain comparison of all token pairs, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lantern.llm.token_alignment import alignment_counts, token_groups
from lantern.llm.tokenizer import TokenizerFile

ROWS = "doc_id long, text string, block string, pairs string, links string, n_a string"


@pytest.fixture(scope="module")
def files() -> list[TokenizerFile]:
    return [TokenizerFile(os.path.join(os.environ["TOKENIZER_DIR"], x)) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    rng = random.Random(8)
    parts = ["alignment", "Tokenizers", " ", "  ", "é", "ß", "日本語", "🙂", "1234", "\n", "don't", "<|endoftext|>", "<s>", "<0x41>", "ﬁ", "\t", "unbelievable", ".", "a"]
    made = [" ".join(rng.choice(parts) for _ in range(rng.randrange(1, 40))) for _ in range(120)]
    made += [None, "", " ", "x", "word " * 30_000, "x" * 40_000, "the same", "the same"]
    return [(None if k == 7 else k // 2 if k > 100 else k, text, "a", "b", "c", "d") for k, text in enumerate(made)]


def spans(tokens: list[tuple[int, bytes]]) -> list[tuple[int, int, int]]:
    at, found = 0, []
    for ident, data in tokens:
        found.append((ident, at, at + len(data)))
        at += len(data)
    return found


def plain(text: str | None, a: Tokenizer, b: sentencepiece.SentencePieceProcessor, code: dict[str, int]):
    """Tokens as id, start and end in bytes, from the libraries themselves."""
    if not text:
        return [], []
    found = a.encode(f" {text}", add_special_tokens=False)
    left = spans([(k, bytes(code[x] for x in a.id_to_token(k))) for k in found.ids])
    piece = lambda k: bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode()
    tokens = [(k, piece(k)) for k in b.encode(text)]
    same = b"".join(x for _, x in tokens) == f" {text}".encode()
    return (left, spans(tokens)) if same else ([], [])


def test_alignment_equals_a_comparison_of_all_tokens(spark, texts, files):
    a = Tokenizer.from_str(files[0].content.decode())
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_proto=files[1].content)
    letters = sorted(ByteLevel.alphabet())
    printable = [x for x in letters if ord(x) < 256]
    code = {x: ord(x) for x in printable}
    code |= {x: k for x, k in zip([x for x in letters if ord(x) >= 256], [k for k in range(256) if chr(k) not in printable], strict=True)}

    documents, held = [], Counter()
    for ident, text, *_ in texts:
        left, right = plain(text, a, b, code)
        links, k = [], 0
        for one, start, end in left:
            while k and right[k - 1][2] > start:
                k -= 1
            while k < len(right) and right[k][1] < end:
                if right[k][2] > start:
                    links.append((one, right[k][0]))
                k += 1
        ends = sorted({x[2] for x in left} & {x[2] for x in right})
        groups = [[], []]
        for side, tokens in zip(groups, (left, right), strict=True):
            by_end = defaultdict(list)
            at = 0
            for token, _, end in tokens:
                by_end[at].append(str(token))
                at += at < len(ends) and end == ends[at]
            side.extend(",".join(by_end[k]) for k in range(len(ends)))
        documents.append((ident, left, right, links, ";".join(map("|".join, zip(*groups, strict=True)))))
        held.update(set(links))
    highest = defaultdict(int)
    for (one, _), n in held.items():
        highest[one] = max(highest[one], n)

    wanted = [
        (ident, len(left), len(right), groups.count("|"), len(links), sum(held[x] == highest[x[0]] for x in links), sum(held[x] for x in links), hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        for ident, left, right, links, groups in documents
    ]
    docs = spark.createDataFrame(texts, ROWS).repartition(4)
    order = lambda rows: sorted(map(tuple, rows), key=str)
    assert order(alignment_counts(docs, *files).collect()) == order(wanted)
    assert sum(x[1] > 0 for x in wanted) > 60
    assert order((x.doc_id, x.groups) for x in token_groups(docs, *files).collect()) == order((x[0], x[4]) for x in documents)


def test_alignment_of_no_rows(spark, texts, files):
    assert alignment_counts(spark.createDataFrame(texts, ROWS).limit(0), *files).collect() == []
