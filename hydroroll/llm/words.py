"""Words and tokens of whole texts, looked up once for every distinct word."""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A word: a run of characters other than ASCII white space. For Spark SQL and for Python alike.
WORD = r"[^\x20\x09-\x0D]+"
#: Small Latin letters, each of which is one character in every normal form, and the punctuation behind them.
LATIN_WORD = r"^(?P<stem>[a-zß-öø-ÿ]+)(?P<marks>[!-/:-@\[-`{-~]*)$"
#: New words that a tokenizer gets in one call.
WORDS_AT_ONCE = 4096


class WordNumbers:
    """Numbers distinct words, and calls ``learn`` with those not seen before.

    Before a call that would find more than ``characters`` held, everything
    is forgotten, so that memory stays bounded whatever the vocabulary.
    """

    def __init__(self, characters: int = 4_000_000):
        self.characters = characters
        self.forget()

    def forget(self) -> None:
        self.numbers: dict = defaultdict(count().__next__)  # a word not seen before gets the next number
        self.held = 0

    def learn(self, words: list) -> None:
        raise NotImplementedError

    def look_up(self, words: list) -> np.ndarray:
        if self.held > self.characters:
            self.forget()
        known = len(self.numbers)
        found = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        if new := [*islice(reversed(self.numbers), len(self.numbers) - known)][::-1]:
            self.held += sum(map(len, new))
            self.learn(new)
        return found


def strings(array: pa.Array) -> list[str]:
    """As ``to_pylist``, without an object of Arrow's for each string."""
    return array.to_numpy(zero_copy_only=False).tolist()


class Runs:
    """Runs of ids that stand one behind the other in ``ids``, with the length of each."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        self.ids, self.lengths = ids.astype(np.int32, copy=False), lengths
        self.starts = np.cumsum(lengths) - lengths

    @classmethod
    def of(cls, lists: Sequence[Sequence[int]]) -> Runs:
        lengths = np.fromiter(map(len, lists), np.int64, len(lists))
        return cls(np.fromiter(chain.from_iterable(lists), np.int32, int(lengths.sum())), lengths)

    def __add__(self, other: Runs) -> Runs:
        return Runs(np.concatenate([self.ids, other.ids]), np.concatenate([self.lengths, other.lengths]))

    def __getitem__(self, places: np.ndarray) -> Runs:
        lengths = self.lengths[places]
        shift = self.starts[places] - np.cumsum(lengths) + lengths
        return Runs(self.ids[np.repeat(shift, lengths) + np.arange(lengths.sum())], lengths)


class WordTokens(WordNumbers):
    """Token ids of texts from a tokenizer that never joins words over a blank."""

    def __init__(self, encode: Callable[[list[str]], Runs | list[Sequence[int]]], characters: int = 4_000_000, prepare: Callable[[str], str] = str):
        self.encode, self.prepare = encode, prepare
        super().__init__(characters)

    def runs_of(self, words: pa.Array) -> Runs:
        """The ids of each of ``words``, which are distinct."""
        places = self.look_up(strings(words))  # first, as it adds to the runs
        return self.runs[places]

    def forget(self) -> None:
        super().forget()
        self.runs = Runs.of([])

    def learn(self, words: list[str]) -> None:
        found = self.encode(words)
        self.runs += found if isinstance(found, Runs) else Runs.of(found)

    def tokens(self, texts: list[str | None], at_once: int = 256) -> list[np.ndarray]:
        """The ids of every text; null counts as empty.

        Distinct words are looked up together. The texts are parted into
        words, and their ids put in order, ``at_once`` texts at a time, as
        either takes several times the room of the texts.
        """
        if not texts:
            return []
        words, ends = [], []
        for first in range(0, len(texts), at_once):
            # Only blanks and line feeds part the texts here: other white space is left to the tokenizer.
            parted = pc.split_pattern(pa.array([self.prepare(t or "").replace("\n", " ") for t in texts[first : first + at_once]], pa.large_string()), " ")
            words.append(parted.values.dictionary_encode())
            ends.append(parted.offsets.to_numpy()[1:])
        words = pa.chunked_array(words).unify_dictionaries().chunks
        known, ids = self.runs_of(words[0].dictionary), []
        for part, end in zip(words, ends, strict=True):
            found = known[part.indices.to_numpy()]
            bounds = np.concatenate([[0], np.cumsum(found.lengths)])[end]
            ids += np.split(found.ids, bounds[:-1])
        return ids


class ManyWordTokens(WordTokens):
    """As `WordTokens`, for texts of some megabytes at once.

    The words seen before stand in one Arrow array, which takes a fraction of
    a dictionary's memory. It is indexed anew for each call, so it suits calls
    that look up many words.
    """

    def forget(self) -> None:
        self.words, self.runs, self.held = pa.array([], pa.large_string()), Runs.of([]), 0

    def runs_of(self, words: pa.Array) -> Runs:
        if self.held > self.characters:
            self.forget()
        places = pc.index_in(words, value_set=self.words)
        if places.null_count:
            is_new = places.is_null()
            new = words.filter(is_new)
            numbers = np.arange(len(self.words), len(self.words) + len(new), dtype=np.int32)
            places = pc.replace_with_mask(places, is_new, pa.array(numbers))
            self.words = pa.concat_arrays([self.words, new])
            self.held += pc.sum(pc.utf8_length(new)).as_py()
            self.learn(strings(new))
        return self.runs[places.to_numpy()]


def is_latin(text: str) -> bool:
    """Whether all characters are Latin-1, where each letter has one form and one small letter."""
    try:
        return text.isascii() or bool(text.encode("latin-1"))
    except UnicodeEncodeError:
        return False


def word_bpe(path: str | None = None, special: bool = True, memory: type[WordTokens] = WordTokens) -> WordTokens:
    """Tokens of a ``tokenizers`` file whose model drops white space and case, and marks the last token of a word.

    ``special``: whether the strings of special tokens in a text become these
    tokens. New words of Latin letters go straight to the model, all at once,
    and the punctuation behind them is looked up; the tokenizer's rules for
    splitting and normalising words concern others only. ``memory`` says how
    words seen before are held.
    """
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit
    from tokenizers.pre_tokenizers import Sequence as Steps

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
    tokenizer = Tokenizer.from_file(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = not special
    plain = Tokenizer(tokenizer.model)
    plain.pre_tokenizer = Steps([CharDelimiterSplit(" "), ByteLevel(add_prefix_space=False, use_regex=False)])
    vocabulary = tokenizer.get_vocab()
    is_last = np.zeros(max(vocabulary.values()) + 1, bool)
    is_last[[i for token, i in vocabulary.items() if token.endswith(tokenizer.model.end_of_word_suffix)]] = True

    def prepare(text: str) -> str:
        """The text with fewer distinct words and the same tokens."""
        return text.lower() if is_latin(text) and "<|" not in text else text

    def in_parts(words: list[str]) -> Iterator[list[str]]:
        """The tokenizer takes many times the room of its words until a call ends, so it gets some words at a time."""
        return (words[i : i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE))

    def whole(words: list[str]) -> Runs:
        return Runs.of([x.ids for part in in_parts(words) for x in tokenizer.encode_batch_fast(part, add_special_tokens=False)])

    def merged(stems: list[str]) -> Runs:
        parts = [np.array(plain.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, np.int32) for part in in_parts(stems)]
        ids = np.concatenate([*parts, np.zeros(0, np.int32)])
        return Runs(ids, np.diff(np.flatnonzero(is_last[ids]), prepend=-1))

    known_stems = memory(merged)  # many new words are known ones with other punctuation

    def encode(words: list[str]) -> Runs:
        parts = pc.extract_regex(pa.array(words, pa.large_string()), LATIN_WORD)
        latin = parts.is_valid().to_numpy(zero_copy_only=False)
        stems, marks = (pc.struct_field(parts, name).drop_null().dictionary_encode() for name in ("stem", "marks"))
        others = [words[i] for i in np.flatnonzero(~latin)]
        known = known_stems.runs_of(stems.dictionary) + whole(strings(marks.dictionary)) + whole([*others, ""])
        # A word is two runs: its stem and its marks, or the whole of it and the empty one at the end.
        places = np.full((len(words), 2), len(known.lengths) - 1)
        places[latin, 0] = stems.indices.to_numpy()
        places[latin, 1] = len(stems.dictionary) + marks.indices.to_numpy()
        places[~latin, 0] = len(stems.dictionary) + len(marks.dictionary) + np.arange(len(others))
        runs = known[places.ravel()]
        return Runs(runs.ids, runs.lengths.reshape(-1, 2).sum(axis=1))

    return memory(encode, 6_000_000, prepare)
