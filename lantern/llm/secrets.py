"""Credentials in texts: fixed patterns, and formats learned from what they find.

The patterns yield labelled credentials. Their formats are learned as probabilistic
automata, one for each kind, and one more for the long tokens of ordinary text. Those are
learned from tokens that several documents hold, the most common first: a credential stands
in few, so even many unknown ones do not pass for ordinary text. A token outside all pattern matches is reported if a credential automaton explains it far better
than the one for ordinary text, and about as well as the credentials themselves.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lantern.llm.automata import Automaton, shape
from lantern.llm.storage import saved
from lantern.llm.words import chunks, word_spans

ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Order of kinds among matches that start at one place; "learned" ones come from the automata.
KINDS = ["assign", "access", "hex", "learned"]
NAMES = [b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key"]
#: A token is a run of so many of these characters, as short as the shortest labelled credential.
SHORTEST = 12
TOKEN_CHARACTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: An automaton is learned from at most so many distinct examples.
EXAMPLES = 1500
#: Longer values are judged as a whole too, but are no examples.
LONGEST_EXAMPLE = 512
#: Mean log-likelihood a character by which a credential must beat ordinary text.
MARGIN = 0.5

_SPAN = "array<struct<kind:string,start:long,end:long,value:string>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string())]))
#: Bytes with a space in place of everything that no token holds.
_TOKENS_ONLY = np.full(256, ord(" "), np.uint8)
_TOKENS_ONLY[list(TOKEN_CHARACTERS)] = list(TOKEN_CHARACTERS)


def _tokens(data: np.ndarray, bounds: np.ndarray) -> list[list[tuple[int, int]]]:
    """The bytes at which the tokens of each row start and end."""
    starts, ends = word_spans(_TOKENS_ONLY[data], bounds)
    long = ends - starts >= SHORTEST
    starts, ends = starts[long], ends[long]
    first = np.searchsorted(starts, bounds).tolist()
    spans = list(zip(starts.tolist(), ends.tolist(), strict=True))
    return [spans[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]


def _in_characters(raw: bytes, start: int, spans: list[tuple[int, int]]) -> list[tuple[int, int, str]]:
    """Start, end and value of the tokens of a text that starts at ``start``, counted in code points."""
    found, at = [], 0
    for a, b in spans:
        at += len(raw[start:a].decode())
        found.append((at, at + b - a, raw[a:b].decode()))
        at, start = at + b - a, b
    return found


def pattern_matches(text: str, tokens: list[tuple[int, int, str]]) -> list[tuple[str, int, int, str]]:
    """Kind, start, end and value of every match, by start and then by kind.

    Access keys and hex values lie within one of the tokens. ``text`` may be left empty if it
    has none of the ``NAMES``.
    """
    found = [("assign", *m.span(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= SHORTEST]
    for at, _, value in tokens:
        for kind, pattern in (("access", ACCESS), ("hex", HEX)):
            found += [(kind, at + m.start(), at + m.end(), m[0]) for m in pattern.finditer(value)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def _matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, bounds in chunks(batches):
        raw, base, rest = data.tobytes(), [], []
        lower = raw.lower()
        for start, end, spans in zip(bounds[:-1].tolist(), bounds[1:].tolist(), _tokens(data, bounds), strict=True):
            named = any(lower.find(name, start, end) >= 0 for name in NAMES)
            tokens = _in_characters(raw, start, spans)
            found = pattern_matches(raw[start:end].decode() if named else "", tokens)
            base.append([dict(zip(("kind", "start", "end", "value"), x, strict=True)) for x in found])
            rest.append([{"kind": "learned", "start": a, "end": b, "value": value} for a, b, value in tokens if not any(a < y and x < b for _, x, y, _ in found)])
        yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(base, _SPANS), pa.array(rest, _SPANS)], ["doc_id", "base", "rest"])


def _ordinary(rows: DataFrame) -> list[str]:
    """The tokens outside pattern matches that most documents hold, two at least."""
    held = rows.select(F.explode(F.array_distinct("rest.value")).alias("value")).where(F.length("value") <= LONGEST_EXAMPLE)
    common = held.groupBy("value").agg(F.count("*").alias("documents")).where("documents > 1")
    return [x["value"] for x in common.orderBy(F.desc("documents"), F.xxhash64("value"), "value").limit(EXAMPLES).collect()]


def _credentials(rows: DataFrame) -> list[tuple[str, str]]:
    """A choice of distinct pattern matches of each kind, by their hash."""
    values = rows.select(F.explode("base").alias("x")).select("x.kind", "x.value").where(F.length("value") <= LONGEST_EXAMPLE).distinct()
    kinds = [values.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(EXAMPLES) for kind in KINDS[:-1]]
    return [tuple(x) for part in kinds for x in part.collect()]


def _judged(credentials: list[tuple[str, str]], ordinary: list[str]) -> Callable:
    """Keep the tokens that look like credentials."""
    text = Automaton(ordinary)
    models = []
    for kind in KINDS[:-1]:
        values = [value for name, value in credentials if name == kind]
        # without a model of ordinary text, any long word would pass for a credential
        if values and ordinary:
            model = Automaton(values)
            # one in a hundred credentials may fall below the bound
            models.append((model, sorted(map(model.score, values))[len(values) // 100]))

    def secret(value: str) -> bool:
        plain = text.score(value)
        return any((score := model.score(value)) >= least and score >= plain + MARGIN for model, least in models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lru_cache(100_000)(secret)
        for batch in batches:
            rest = [[x for x in spans if known(shape(x["value"]))] for spans in batch.column("rest").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("base"), pa.array(rest, _SPANS)], ["doc_id", "base", "rest"])

    return run


def secret_spans(docs: DataFrame) -> DataFrame:
    """Find credentials in every whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null counts as the empty
    text. Without any pattern match in the corpus, or any long token that two documents
    hold, there is nothing to learn from, and only the patterns count. Formats are learned
    from values of up to ``LONGEST_EXAMPLE`` characters. Places are code points, ends exclusive.

    Returns for every row ``doc_id``, ``base`` (pattern matches) and ``rest`` (learned formats).
    """
    found = saved(docs.select("doc_id", "text").mapInArrow(_matched, f"doc_id long, base {_SPAN}, rest {_SPAN}"), "secret-matches")
    return found.mapInArrow(_judged(_credentials(found), _ordinary(found)), f"doc_id long, base {_SPAN}, rest {_SPAN}")


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts and places of the credentials, without their values."""
    places = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    number = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    # pattern matches and learned ones never overlap, so the start alone orders them; sorting
    # by (start, place in the list) keeps the order of kinds
    both = F.transform(F.concat("base", "rest"), lambda x, i: F.struct(x["start"].alias("start"), i.alias("i"), x["kind"].alias("kind"), x["end"].alias("end")))
    return secret_spans(docs).select(
        "doc_id", *map(number, KINDS[:-1]), F.sha2(places(F.col("base")), 256).alias("base_sha256"), places(F.array_sort(both)).alias("spans")
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in the ``documents`` table."""
    return secret_report(spark.read.parquet(f"{sf_dir}/documents.parquet"))
