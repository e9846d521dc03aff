"""Token ids by a tokenizer whose tokens never cross white space, each word encoded once."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Distinct words remembered, at about 200 bytes each; at this number the memory starts anew.
REMEMBERED = 1_000_000

#: Small letters that no normalization changes.
_LETTERS = "(?:[a-z]|[ß-öø-ÿ])+"
#: How byte-level vocabularies write each byte: printable ones as themselves, the others
#: as the characters from 256 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_WRITTEN = dict(zip((b for b in range(256) if b not in _PRINTABLE), range(256, 512)))


class WordTokens:
    """Encodes texts as the tokenizer does, without special tokens. It must lower the case
    of letters and split runs of letters from other characters, so that a word's ids do
    not depend on its neighbours and a full stop after letters is a token of its own."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.stops = {s: self.tokenizer.encode(s, add_special_tokens=False).ids[0] for s in ".,"}
        self.forget()

    def forget(self) -> None:
        """Gives back the memory of all words."""
        self.places: dict[str, int] = {}
        self.lengths, self.starts = np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _learn(self, words: pa.Array) -> None:
        plain = pc.match_substring_regex(words, f"^{_LETTERS}$")
        tokenize = self.tokenizer.model.tokenize
        letters, others = words.filter(plain).to_pylist(), words.filter(pc.invert(plain)).to_pylist()
        found = [[t.id for t in tokenize(w.encode().decode("latin-1").translate(_WRITTEN))] for w in letters]
        for first in range(0, len(others), 1000):
            batch = [[w] for w in others[first : first + 1000]]
            encoded = self.tokenizer.encode_batch(batch, is_pretokenized=True, add_special_tokens=False)
            found += [e.ids for e in encoded]
        self.places.update(zip(letters + others, range(len(self.lengths), len(self.lengths) + len(found))))
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(lengths) - lengths)
        self.lengths = np.append(self.lengths, lengths)
        self.ids = np.concatenate([self.ids, np.fromiter((i for f in found for i in f), np.uint32, lengths.sum())])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text of a string column without nulls."""
        if not pc.any(pc.match_substring(texts, "<|")).as_py():  # names of special tokens keep their case
            texts = pc.ascii_lower(texts)
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        stems = pc.replace_substring_regex(coded.dictionary, f"^({_LETTERS})[.,]$", r"\1")
        stopped = pc.not_equal(stems, coded.dictionary).to_numpy(zero_copy_only=False)
        names = stems.to_pylist()
        if len(self.places) + len(names) > REMEMBERED:
            self.forget()
        known = pa.array([n in self.places for n in names], pa.bool_())
        fresh = stems.filter(pc.invert(known)).unique()
        if len(fresh):
            self._learn(fresh)
        places = np.fromiter(map(self.places.__getitem__, names), np.int64, len(names))
        stop_ids = np.zeros(len(names), np.uint32)
        for stop, token in self.stops.items():
            stop_ids[pc.ends_with(coded.dictionary, stop).to_numpy(zero_copy_only=False)] = token

        word = coded.indices.to_numpy()
        lengths = (self.lengths[places] + stopped)[word]
        ends = np.cumsum(lengths)
        at = np.repeat(self.starts[places][word] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
        ids = self.ids.take(at, mode="clip") if len(self.ids) else np.empty(0, np.uint32)
        with_stop = stopped[word]
        ids[ends[with_stop] - 1] = stop_ids[word[with_stop]]
        first = words.offsets.to_numpy() - words.offsets[0].as_py()
        return np.split(ids, np.append(0, ends)[first[1:-1]])


@functools.lru_cache(maxsize=1)
def word_tokens(definition: str) -> WordTokens:
    """One encoder per process, so that its tasks share the words."""
    return WordTokens(definition)
