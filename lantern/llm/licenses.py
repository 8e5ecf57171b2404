"""License statements in texts, by ordered signature rules.

A rule is a regular expression over the words of a text: a license's name in one of its
uses, its short identifier after "license", or the opening words of its standard text. A rule
is tried only on texts that hold one of its keywords. What lies wholly inside a detection of a rule with higher priority
is dropped, so "gnu general public license version 3" is not also reported as a version-less
license. Detections that only share a word both stand, as in "BSD License, Apache 2.0".
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lantern.llm.words import chunks

#: Phrases that are always reported, wherever their words stand one after the other.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Label, and the license's names as normalised words, more specific licenses first.
NAMES = {
    "agpl-3": r"(?:gnu )?affero general public license(?: (?:v(?:ersion)? ?3(?: 0)?|3 0))?|agpl ?v?3(?: 0)?",
    "lgpl-2.1": r"(?:gnu )?lesser general public license (?:v(?:ersion)? ?)?2 1|lgpl ?v?2 1",
    "lgpl-3": r"(?:gnu )?lesser general public license (?:v(?:ersion)? ?3(?: 0)?|3 0)|lgpl ?v?3(?: 0)?",
    "lgpl": r"(?:gnu )?(?:lesser|library) general public license(?: v(?:ersion)? ?[0-9](?: [0-9])?| [0-9] [0-9])?|lgpl",
    "gpl-2": r"(?:gnu )?general public license (?:v(?:ersion)? ?2(?: 0)?|2 0)|(?:gnu )?gpl ?v?2(?: 0)?",
    "gpl-3": r"(?:gnu )?general public license (?:v(?:ersion)? ?3(?: 0)?|3 0)|(?:gnu )?gpl ?v?3(?: 0)?",
    "gpl": r"gnu general public license|gnu gpl",
    "gfdl": r"gnu free documentation license|gfdl",
    "apache-1.1": r"apache (?:software )?license (?:v(?:ersion)? ?)?1 1|apache 1 1",
    "apache-2": r"apache (?:software )?license (?:v(?:ersion)? ?)?2(?: 0)?|apache 2(?: 0)?",
    "cc-by-nc-nd": r"(?:cc|creative commons) (?:by|attribution) (?:nc|noncommercial|non commercial) (?:nd|noderivatives|no derivatives)(?: [1-4] [05])?",
    "cc-by-nc-sa": r"(?:cc|creative commons) (?:by|attribution) (?:nc|noncommercial|non commercial) (?:sa|sharealike|share alike)(?: [1-4] [05])?",
    "cc-by-nc": r"(?:cc|creative commons) (?:by|attribution) (?:nc|noncommercial|non commercial)(?: [1-4] [05])?",
    "cc-by-nd": r"(?:cc|creative commons) (?:by|attribution) (?:nd|noderivatives|no derivatives)(?: [1-4] [05])?",
    "cc-by-sa": r"(?:cc|creative commons) (?:by|attribution) (?:sa|sharealike|share alike)(?: [1-4] [05])?",
    "cc-by": r"(?:cc by|creative commons attribution)(?: [1-4] [05])?",
    "cc0": r"cc0(?: 1 0)?|creative commons zero",
    "mit": r"mit license|expat license",
    "bsd-2-clause": r"(?:bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd|freebsd)(?: license)?",
    "bsd-3-clause": r"(?:bsd 3 clause|3 clause bsd|three clause bsd|new bsd|modified bsd|revised bsd)(?: license)?",
    "bsd-4-clause": r"(?:bsd 4 clause|4 clause bsd|four clause bsd|original bsd)(?: license)?",
    "0bsd": r"0bsd|zero clause bsd",
    "bsd": r"bsd (?:style )?license",
    "isc": r"isc license",
    "mpl-1.1": r"mozilla public license (?:v(?:ersion)? ?)?1 1|mpl ?v?1 1",
    "mpl-2": r"mozilla public license (?:v(?:ersion)? ?2(?: 0)?|2 0)|mpl ?v?2(?: 0)?",
    "epl-1": r"eclipse public license (?:v(?:ersion)? ?1(?: 0)?|1 0)|epl ?v?1(?: 0)?",
    "epl-2": r"eclipse public license (?:v(?:ersion)? ?2(?: 0)?|2 0)|epl ?v?2(?: 0)?",
    "cddl": r"common development and distribution license|cddl",
    "eupl": r"european union public licen[cs]e|eupl",
    "artistic-2": r"artistic license 2(?: 0)?",
    "artistic": r"artistic license",
    "boost-1": r"boost software license(?: version 1 0)?",
    "zlib": r"zlib license",
    "unlicense": r"the unlicense",
    "wtfpl": r"wtfpl",
    "odbl": r"open database license|odbl",
    "ofl": r"sil open font license",
    "python": r"python software foundation license|psf license",
    "postgresql": r"postgresql license",
    "public-domain": r"(?:in|into|to) the public domain",
    "proprietary": r"all rights reserved",
}
#: Identifiers that name a license only after words like "license:".
IDENTIFIERS = {
    "mit": r"mit", "isc": r"isc", "zlib": r"zlib", "boost-1": r"bsl 1 0", "unlicense": r"unlicense", "python": r"psf 2 0",
    "postgresql": r"postgresql", "ofl": r"ofl 1 1", "apache-1.1": r"apache 1 1", "artistic-2": r"artistic 2 0", "proprietary": r"proprietary",
}
#: Opening words of standard license texts.
OPENINGS = {
    "mit": r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    "boost-1": r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation",
    "bsd": r"redistribution and use in source and binary forms with or without modification are permitted",
    "isc": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted",
    "unlicense": r"this is free and unencumbered software released into the public domain",
}
#: One of these stands in every match of the label's rules.
KEYWORDS = {
    "agpl-3": ["affero", "agpl"], "lgpl-2.1": ["general public", "lgpl"], "lgpl-3": ["general public", "lgpl"], "lgpl": ["general public", "lgpl"],
    "gpl-2": ["general public", "gpl"], "gpl-3": ["general public", "gpl"], "gpl": ["general public", "gpl"], "gfdl": ["free documentation", "gfdl"],
    "apache-1.1": ["apache"], "apache-2": ["apache"],
    "cc-by-nc-nd": [" cc ", "creative commons"], "cc-by-nc-sa": [" cc ", "creative commons"], "cc-by-nc": [" cc ", "creative commons"],
    "cc-by-nd": [" cc ", "creative commons"], "cc-by-sa": [" cc ", "creative commons"], "cc-by": [" cc ", "creative commons"], "cc0": ["cc0", "creative commons"],
    "mit": [" mit ", "expat", "hereby granted"],
    "bsd-2-clause": ["bsd"], "bsd-3-clause": ["bsd"], "bsd-4-clause": ["bsd"], "0bsd": ["bsd"], "bsd": ["bsd", "redistribution and use"],
    "isc": [" isc ", "hereby granted"], "mpl-1.1": ["mozilla", " mpl"], "mpl-2": ["mozilla", " mpl"], "epl-1": ["eclipse", " epl"], "epl-2": ["eclipse", " epl"],
    "cddl": ["common development", "cddl"], "eupl": ["european union", "eupl"], "artistic-2": ["artistic"], "artistic": ["artistic"],
    "boost-1": ["boost", " bsl ", "hereby granted"], "zlib": ["zlib"], "unlicense": ["unlicense", "unencumbered"], "wtfpl": ["wtfpl"],
    "odbl": ["open database", "odbl"], "ofl": ["open font", " ofl "], "python": ["python", " psf "], "postgresql": ["postgresql"],
    "public-domain": ["public domain"], "proprietary": ["all rights reserved", "proprietary"],
}
#: How a name may be used, the surest first, with the confidence it gives.
USES = [
    (r"spdx license identifier (?:{})", 1.0),
    (r"(?:licensed|released|distributed|published|available|provided|covered|issued|offered) under (?:the )?(?:terms (?:and conditions )?of )?(?:the )?(?:{})", 0.95),
    (r"under (?:the )?(?:terms (?:and conditions )?of )?(?:the )?(?:{})", 0.9),
    (r"(?:license|licensing) (?:is )?(?:the )?(?:{})", 0.8),
    (r"subject to (?:the )?(?:terms of )?(?:the )?(?:{})", 0.8),
    (r"(?:{})", 0.6),
]


def _rules() -> Iterator[tuple[str, float, str]]:
    """Label, confidence and expression, in order of priority."""
    yield from ((label, 1.0, opening) for label, opening in OPENINGS.items())
    for use, sure in USES:
        # the license's own name first, so that "license mit license" is one statement
        yield from ((label, sure, use.format(name)) for label, name in NAMES.items())
        if "license" in use:
            yield from ((label, sure, use.format(name)) for label, name in IDENTIFIERS.items())


#: Keywords, label, confidence and expression; "license" may be spelled "licence".
RULES = [
    ([key.encode() for key in KEYWORDS[label]], label, sure, re.compile(rf"(?<= )(?:{rule.replace('license', 'licen[cs]e')})(?= )".encode()))
    for label, sure, rule in _rules()
]
ALL_KEYWORDS = sorted({key for keys, *_ in RULES for key in keys})
#: Word bytes in lower case, all others as a space.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))

COLUMNS = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, detections array<struct<label:string,start:long,end:long>>"
_ARROW = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64(), pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))]


def phrase_places(text: bytes) -> list[tuple[int, str]]:
    """First word and label of every place of a phrase in normalised text."""
    found = []
    for phrase, label in PHRASES.items():
        wanted = f" {phrase} ".encode()
        at = text.find(wanted)
        while at >= 0:
            found.append((text.count(b" ", 0, at + 1) - 1, label))
            at = text.find(wanted, at + 1)
    return sorted(found)


def detections(text: bytes) -> list[tuple[str, float, int, int]]:
    """Label, confidence and byte range of the statements that no stronger one contains."""
    kept: list[tuple[str, float, int, int]] = []
    held = {key for key in ALL_KEYWORDS if key in text}
    for keys, label, sure, rule in RULES if held else []:
        if held.isdisjoint(keys):
            continue
        for match in rule.finditer(text):
            start, end = match.span()
            if not any(a <= start and end <= b for _, _, a, b in kept):
                kept.append((label, sure, start, end))
    return kept


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, bounds in chunks(batches):
        folded, out = data.tobytes().translate(FOLD), []
        for ident, start, end in zip(rows.column("doc_id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            words = folded[start:end].split()
            text = b" " + b" ".join(words) + b" "
            base, more = phrase_places(text), detections(text)
            labels = {label for _, label in base}
            spans = [{"label": label, "start": text.count(b" ", 0, a) - 1, "end": text.count(b" ", 0, b)} for label, _, a, b in sorted(more, key=lambda x: x[2:])]
            out.append((
                ident, len(words), len(base), base[0][0] if base else None, base[-1][0] if base else None, ",".join(sorted(labels)),
                ",".join(sorted(labels | {x[0] for x in more})), max([x[1] for x in more] + [0.9] * bool(base), default=0.0), spans,
            ))
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*out, strict=True), _ARROW, strict=True)], [x.split()[0] for x in COLUMNS.split(", ")])


def license_statements(docs: DataFrame) -> DataFrame:
    """Find license statements in every whole text.

    Words are runs of ASCII letters and digits and of all non-ASCII characters, A-Z in
    lower case. ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null counts as
    the empty text, which has no words and no labels.

    Returns for every row its number of words; the number, first and last place of the
    fixed phrases and their labels; all labels; the surest rule's confidence; and the
    detections with their word ranges.
    """
    return docs.select("doc_id", "text").mapInArrow(_scanned, COLUMNS)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License statements of the ``documents`` table."""
    return license_statements(spark.read.parquet(f"{sf_dir}/documents.parquet"))
