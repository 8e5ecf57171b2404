"""Run public tokenizers inside Spark tasks, from the contents of their files."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np

from lantern.llm.memory import release_memory
from lantern.llm.words import exact_hashes, word_spans

#: A worker remembers the ids of so many words.
MAX_CACHED_WORDS = 400_000
#: So many words are encoded in one call, with this text between them.
WORDS_PER_CALL = 256
BETWEEN = "\x01"
#: Punctuation that is cut off from letters before it.
STOPS = np.isin(np.arange(256), list(b"!%&*,.:;?"))
LETTERS = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
#: Second bytes of U+00C0 to U+00FF, after 0xC3, without the multiplication and division signs.
LATIN = np.isin(np.arange(256), [x for x in range(0x80, 0xC0) if x not in (0x97, 0xB7)])
_LOADED: dict[str, WordEncoder] = {}


class TokenizerFile:
    """A tokenizer's file, read where the job is started and sent to the tasks with it.

    ``.json`` files are read by the tokenizers library, ``.model`` files by sentencepiece.
    ``by_word`` says that white space only separates words and yields no ids itself, and
    that letters never share an id with a stop, comma or the like after them. Each distinct
    word is then encoded once, apart from the punctuation that follows it, and remembered.
    """

    def __init__(self, path: str, by_word: bool = False) -> None:
        self.content = Path(path).read_bytes()
        self.kind = Path(path).suffix
        self.by_word = by_word
        self.version = hashlib.sha256(self.content).hexdigest()

    def encoder(self) -> WordEncoder:
        """The encoder of this file, loaded once in each Python worker."""
        if self.version not in _LOADED:
            _LOADED[self.version] = WordEncoder(self)
        return _LOADED[self.version]


def forget_encoders() -> None:
    """Free what encoders remember in this Python worker, for tasks that need its memory otherwise.

    Workers are reused, so a task may find the encoders of an earlier job.
    """
    if _LOADED:
        _LOADED.clear()
        release_memory()


def _library(file: TokenizerFile) -> Callable[[list[str]], list[list[int]]]:
    if file.kind == ".model":
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=file.content)
        return lambda texts: model.encode(texts, num_threads=1)
    # the other cores have tasks of their own
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(file.content.decode())
    model.no_truncation()
    model.no_padding()
    return lambda texts: [x.ids for x in model.encode_batch_fast(texts, add_special_tokens=False)]


def _stops_after_letters(data: np.ndarray) -> np.ndarray:
    """Places of punctuation marks that follow a letter."""
    at = np.flatnonzero(STOPS[data])
    at = at[at > 1]
    return at[LETTERS[data[at - 1]] | (LATIN[data[at - 1]] & (data[at - 2] == 0xC3))]


class KnownWords:
    """Words by hash, with where the ids of each start in one list of all ids, and how many they are."""

    def __init__(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, "<u4")
        self._again = np.zeros(0, bool)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each word here, and which words are here at all."""
        at = np.searchsorted(self.hashes, hashes)
        known = np.append(self.hashes, np.uint64(0))[at] == hashes
        return at, known & (at < len(self.hashes))

    def came_up(self, at: np.ndarray) -> None:
        """Note that the words at these places were needed again."""
        self._again[at] = True

    def forget(self) -> None:
        """Keep only the words that were needed again since the last time."""
        kept = np.flatnonzero(self._again)
        sizes = self.sizes[kept]
        starts = np.cumsum(sizes) - sizes
        self.ids = self.ids[np.repeat(self.starts[kept] - starts, sizes) + np.arange(sizes.sum())]
        self.hashes, self.starts, self.sizes, self._again = self.hashes[kept], starts, sizes, np.zeros(len(kept), bool)

    def add(self, hashes: np.ndarray, ids: list[bytes]) -> None:
        """Add new words, in the order of their hashes."""
        at = np.searchsorted(self.hashes, hashes)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        self.starts = np.insert(self.starts, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.hashes, self.sizes, self._again = np.insert(self.hashes, at, hashes), np.insert(self.sizes, at, sizes), np.insert(self._again, at, False)
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(ids), "<u4")])


class WordEncoder:
    """Token ids of whole texts, as packed 32-bit numbers."""

    def __init__(self, file: TokenizerFile) -> None:
        self._encode = _library(file)
        self._by_word = file.by_word
        self._known = KnownWords()

    def _packed(self, texts: list[bytes]) -> list[bytes]:
        return [np.array(ids, "<u4").tobytes() for ids in self._encode([x.decode() for x in texts])]

    def _packed_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of every word, many words to a call, as calls cost more than most words."""
        groups = [words[k : k + WORDS_PER_CALL] for k in range(0, len(words), WORDS_PER_CALL)]
        between = f" {BETWEEN} "
        mark, *more = self._encode([BETWEEN])[0]
        found = []
        for group, ids in zip(groups, self._encode([between.join(map(bytes.decode, x)) for x in groups]), strict=True):
            ids = np.array(ids, "<u4")
            ends = np.flatnonzero(ids == mark).tolist()
            if more or len(ends) != len(group) - 1:  # a word holds the mark itself
                found += self._packed(group)
                continue
            raw = ids.tobytes()
            found += [raw[4 * a : 4 * b] for a, b in zip([0, *(x + 1 for x in ends)], [*ends, len(ids)], strict=True)]
        return found

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """The ids of every text, without any added special tokens.

        The texts are the parts of the UTF-8 bytes ``data`` between neighbouring ``bounds``.
        """
        raw = data.tobytes()
        if not self._by_word:
            return self._packed([raw[a:b] for a, b in pairwise(bounds.tolist())])
        starts, ends = word_spans(data, bounds, _stops_after_letters(data))
        hashes, one, which = np.unique(exact_hashes(data, starts, ends), return_index=True, return_inverse=True)
        at, known = self._known.find(hashes)
        self._known.came_up(at[known])
        if not known.all():
            new = one[~known]
            if len(self._known.hashes) + len(new) > MAX_CACHED_WORDS:
                self._known.forget()
            self._known.add(hashes[~known], self._packed_words([raw[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)]))
            at, _ = self._known.find(hashes)

        # put the words' ids one after the other
        at = at[which]
        counts = self._known.sizes[at]
        before = np.cumsum(np.append(0, counts))
        ids = self._known.ids[np.repeat(self._known.starts[at] - before[:-1], counts) + np.arange(before[-1])].tobytes()
        return [ids[4 * a : 4 * b] for a, b in pairwise(before[np.searchsorted(starts, bounds)].tolist())]
