"""Align the tokens of two tokenizers over the same texts.

Both tokenizers cut a text's bytes into tokens. Two tokens are linked if their bytes
overlap, and where both have a boundary the text is cut into groups, the smallest units
that both can express. A batch of documents is merged in lockstep: one state vector holds
each document's place in both token sequences, every step advances all documents, and
finished ones drop out.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lantern.llm.storage import saved, small_or_plain
from lantern.llm.tokenizer import TokenizerFile
from lantern.llm.words import chunks

#: Documents with about so many bytes are merged together and share a list of linked ids.
BLOCK_BYTES = 2 << 20
#: Long documents enter the merge in parts of about so many tokens, so that no step works for one alone.
PART = 512
#: How byte-level vocabularies cut a text before merging, by kinds of characters.
BYTE_LEVEL_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_DOCUMENT = ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"]
_ROWS = "block long, doc_id long, n_a long, n_b long, n_groups long, groups string, links array<int>, pairs array<long>, held array<long>"
_NONE = np.zeros(0, np.int32)
_VOCABULARIES: dict[str, Vocabulary] = {}


def _byte_level(content: bytes) -> tuple[list[bytes], Callable[[str], list[int]]]:
    """Token bytes and encoder of a byte-level BPE in a tokenizers file.

    Its ids must follow the order of its merges; tiktoken then gives the same ids at a
    fifth of the time.
    """
    import tiktoken

    model = json.loads(content)["model"]
    merged = [model["vocab"]["".join(x.split(" ") if isinstance(x, str) else x)] for x in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of this vocabulary do not follow its merges")
    # printable bytes stand for themselves, the others for the characters from U+0100 on
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [x for x in range(256) if x not in shown]
    code = {chr(x): x for x in shown} | {chr(256 + k): x for k, x in enumerate(hidden)}
    ranks = {bytes(map(code.__getitem__, token)): ident for token, ident in model["vocab"].items() if set(token) <= set(code)}
    special = {x["id"] for x in json.loads(content)["added_tokens"]}
    ranks = {token: ident for token, ident in ranks.items() if ident not in special}
    table = [b""] * (max(ranks.values()) + 1)
    for token, ident in ranks.items():
        table[ident] = token
    encoding = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PARTS, mergeable_ranks=ranks, special_tokens={})
    return table, lambda text: encoding.encode_ordinary(f" {text}")


def _pieces(content: bytes) -> tuple[list[bytes], Callable[[str], list[int]]]:
    """Token bytes and encoder of a sentencepiece model, which puts a space before each text."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    names = [model.id_to_piece(k) for k in range(model.get_piece_size())]
    table = [bytes([int(x[3:5], 16)]) if model.is_byte(k) else x.replace("▁", " ").encode() for k, x in enumerate(names)]
    return table, model.encode


class Vocabulary:
    """A tokenizer whose tokens are known as bytes. Texts are encoded with a space before them."""

    def __init__(self, file: TokenizerFile) -> None:
        self.table, self.encode = (_pieces if file.kind == ".model" else _byte_level)(file.content)
        self.sizes = np.fromiter(map(len, self.table), np.int64, len(self.table))

    @staticmethod
    def of(file: TokenizerFile) -> Vocabulary:
        """The vocabulary of a file, loaded once in each Python worker."""
        if file.version not in _VOCABULARIES:
            _VOCABULARIES[file.version] = Vocabulary(file)
        return _VOCABULARIES[file.version]

    def tokens(self, text: bytes) -> np.ndarray | None:
        """The ids of a text, or None if they do not spell it."""
        ids = self.encode(text.decode())
        return np.array(ids, np.int32) if b"".join(map(self.table.__getitem__, ids)) == b" " + text else None


def lockstep(ends_a: np.ndarray, first_a: np.ndarray, ends_b: np.ndarray, first_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge the token sequences of all documents at once.

    ``ends`` are the places where tokens end in the joined bytes of all documents, and the
    tokens of document k are those from ``first[k]`` to ``first[k + 1]``. Every document has
    tokens, and both sequences spell the same bytes. Returns the links and the cuts in order,
    each as two rows of places in A and B; a cut names the last token before it.
    """
    # a part may start wherever a token of A ends together with one of B
    at = np.arange(PART, len(ends_a), PART)
    partner = np.searchsorted(ends_b, ends_a[at - 1])
    shared = ends_b[partner] == ends_a[at - 1]
    starts = np.union1d(first_a, at[shared])
    state, stop = np.array([starts[:-1], np.union1d(first_b, partner[shared] + 1)[:-1]]), starts[1:]
    links, cuts = [state[:, :0]], [state[:, :0]]
    while state.shape[1]:
        a, b = ends_a[state[0]], ends_b[state[1]]
        links.append(state)
        cuts.append(state[:, a == b])
        state = state + np.array([a <= b, b <= a])
        going = state[0] < stop
        if not going.all():
            state, stop = state[:, going], stop[going]
    return tuple(_in_order(np.concatenate(x, axis=1)) for x in (links, cuts))


def _in_order(places: np.ndarray) -> np.ndarray:
    """Sort places: both grow from one to the next, over all documents, and so does their sum."""
    at = places.sum(0)
    slots = np.full(at.max(initial=-1) + 1, -1)
    slots[at] = np.arange(len(at))
    return places[:, slots[slots >= 0]]


def _notation(ids_a: np.ndarray, ids_b: np.ndarray, cuts: np.ndarray, names: list[str], size_a: int, size_b: int) -> Callable[[int, int], str]:
    """Write groups like ``a1,a2|b1;a3|b2,b3``: a function of the first and last token, A's and B's counted together."""
    last_a, last_b = np.zeros(len(ids_a), bool), np.zeros(len(ids_b), bool)
    last_a[cuts[0]] = last_b[cuts[1]] = True
    # a group's tokens of A stand before its tokens of B
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    before_b, before_a = np.append(-1, cuts[1])[group_a] + 1, cuts[0][group_b] + 1
    stream = np.empty(len(ids_a) + len(ids_b), np.int64)
    stream[np.arange(len(ids_a)) + before_b] = ids_a + size_a * last_a
    stream[np.arange(len(ids_b)) + before_a] = 2 * size_a + ids_b + size_b * last_b
    return lambda start, end: "".join(map(names.__getitem__, stream[start:end].tolist()))[:-1]


def _both(text: bytes, a: Vocabulary, b: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """A text's tokens of A and of B, or none of either."""
    found = (a.tokens(text), b.tokens(text)) if text else (None, None)
    return (_NONE, _NONE) if any(x is None for x in found) else found


def _aligned(file_a: TokenizerFile, file_b: TokenizerFile) -> Callable:
    """A row for every document, and after those of a block one with its linked id pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = Vocabulary.of(file_a), Vocabulary.of(file_b)
        names = [f"{k}{end}" for table, ends in ((a.table, ",|"), (b.table, ",;")) for end in ends for k in range(len(table))]
        task = TaskContext.get().partitionId() << 33
        for number, (rows, data, bounds) in enumerate(chunks(batches, size=BLOCK_BYTES)):
            raw = data.tobytes()
            tokens = [_both(raw[x:y], a, b) for x, y in pairwise(bounds.tolist())]
            (ids_a, first_a), (ids_b, first_b) = ((np.concatenate(x, dtype=np.int64), np.cumsum([0, *map(len, x)])) for x in zip(*tokens, strict=True))

            full = np.append(np.diff(first_a) > 0, True)
            (at_a, at_b), cuts = lockstep(np.cumsum(a.sizes[ids_a]), first_a[full], np.cumsum(b.sizes[ids_b]), first_b[full])
            link_bounds, cut_bounds = np.searchsorted(at_a, first_a), np.searchsorted(cuts[0], first_a)
            pairs, which = np.unique(ids_a[at_a] << 32 | ids_b[at_b], return_inverse=True)
            row = np.repeat(np.arange(len(tokens)), np.diff(link_bounds))
            held = np.bincount(np.unique(row * len(pairs) + which) % max(1, len(pairs)), minlength=len(pairs))

            written = _notation(ids_a, ids_b, cuts, names, len(a.table), len(b.table))
            links = pa.ListArray.from_arrays(pa.array(link_bounds, pa.int32()), pa.array(which, pa.int32()))
            columns = [rows.column("doc_id"), *(pa.array(np.diff(x), pa.int64()) for x in (first_a, first_b, cut_bounds)), pa.array([written(x, y) for x, y in pairwise((first_a + first_b).tolist())]), links]
            schema = pa.schema([("block", pa.int64()), *zip(_DOCUMENT, [x.type for x in columns], strict=True), ("pairs", pa.list_(pa.int64())), ("held", pa.list_(pa.int64()))])
            block, count = task + number, len(tokens)
            yield pa.RecordBatch.from_arrays([pa.array([block] * count, pa.int64()), *columns, *(pa.nulls(count, x.type) for x in list(schema)[-2:])], schema=schema)
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), *(pa.nulls(1, x.type) for x in columns), pa.array([pairs], pa.list_(pa.int64())), pa.array([held], pa.list_(pa.int64()))], schema=schema)

    return run


def _blocks(docs: DataFrame, a: TokenizerFile, b: TokenizerFile) -> DataFrame:
    return docs.select("doc_id", "text").mapInArrow(_aligned(a, b), _ROWS)


def token_groups(docs: DataFrame, a: TokenizerFile, b: TokenizerFile) -> DataFrame:
    """The smallest groups of tokens of A and B that spell the same bytes, for every document.

    ``a`` and ``b`` are byte-level BPE files (``.json``) or sentencepiece models (``.model``). Texts
    are encoded whole, with a space before them and no special tokens; names of special
    tokens inside texts are plain text. ``docs`` needs ``doc_id`` and ``text``; other columns are
    ignored, and repeated rows are aligned each. A text that is null or empty, or that a
    tokenizer does not give back byte for byte, has no tokens.

    Returns ``doc_id``, ``n_a``, ``n_b`` and ``n_groups``, and ``groups``, written as
    ``a1,a2|b1;a3|b2,b3`` with ids in decimal.
    """
    return _blocks(docs, a, b).where("pairs is null").select("doc_id", "n_a", "n_b", "n_groups", "groups")


def alignment_counts(docs: DataFrame, a: TokenizerFile, b: TokenizerFile) -> DataFrame:
    """How the tokens of every document are linked, and how usual these links are.

    Tokens are linked if their bytes overlap. The count of an id pair is the number of
    documents that hold it linked. Takes the same input as ``token_groups``.

    Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose count no other
    partner of the same id of A exceeds), ``count_sum`` (the counts of all links) and
    ``groups_sha256``, the digest of ``groups``, or '' without tokens.
    """
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    rows = saved(_blocks(docs, a, b).withColumn("groups", digest), "token-links")

    # a block asks for the counts of its distinct pairs, so a pair is not sent for every document
    asked = rows.where("pairs is not null").select("block", F.explode(F.arrays_zip("pairs", "held")).alias("x")).select("block", F.col("x.pairs").alias("pair"), "x.held")
    counts = asked.groupBy("pair").agg(F.sum("held").alias("count")).withColumn("id_a", F.shiftright("pair", 32))
    highest = counts.groupBy("id_a").agg(F.max("count").alias("highest"))
    counts = saved(counts.join(highest, "id_a").select("pair", "count", (F.col("count") == F.col("highest")).cast("long").alias("best")), "linked-ids")
    told = asked.select("block", "pair").join(small_or_plain(counts, F.lit(2)), "pair")
    told = told.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("pair", "count", "best"))).alias("told"))
    told = told.select("block", F.col("told.count").alias("counts"), F.col("told.best").alias("best"))

    total = lambda values: F.coalesce(F.aggregate("links", F.lit(0).cast("long"), lambda so_far, k: so_far + F.get(values, k)), F.lit(0))
    return rows.where("pairs is null").join(told, "block", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.size("links").cast("long").alias("n_links"), total("best").alias("n_best"), total("counts").alias("count_sum"), F.col("groups").alias("groups_sha256")
    )


def document_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ``documents`` table under a byte-level and a sentencepiece vocabulary."""
    files = (TokenizerFile(os.path.join(os.environ["TOKENIZER_DIR"], name)) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return alignment_counts(spark.read.parquet(f"{sf_dir}/documents.parquet"), *files)
