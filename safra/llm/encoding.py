"""Fast exact tokenization of whole texts inside Spark tasks."""

from __future__ import annotations

import json
import os
import string
from array import array
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from safra.llm.tasks import kept

TOKENIZER = "byte_bpe_50k.json"
# How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A space followed by one of these, or ending the text, may belong to a longer run of white space.
ASCII_SPACES = " \t\n\v\f\r"
OTHER_SPACES = "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
# Words a worker remembers; later new ones are encoded each time they come up, so its memory stays bounded.
REMEMBERED = 1_500_000
WORDS_AT_ONCE = 1_000
# Texts encoded together, at most, and about how many bytes. The more there are, the more words they have in common.
TEXTS_AT_ONCE = 2_000
BYTES_AT_ONCE = 8_000_000


def default_tokenizer() -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + n) for n, b in enumerate(hidden)}


class Encoder:
    """Token ids of texts, equal to those of the tokenizer in `path`, but with each distinct word encoded once.

    A byte-level tokenizer always splits a text before a space that stands before a visible character. Texts in which
    every space is of that kind are put together from remembered words, others are encoded as they are.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        about = json.loads(self.tokenizer.to_str())
        pre = about["pre_tokenizer"] or {}
        self.by_word = (
            (pre.get("type"), pre.get("add_prefix_space"), pre.get("use_regex", True)) == ("ByteLevel", False, True)
            and about["model"]["type"] == "BPE"
            and not about["normalizer"]
        )
        self.letters = _byte_letters()
        self.split = regex.compile(SPLIT).findall
        self.words: dict[str, bytes] = {}
        self.ends: dict[str, bytes] = {}
        line_end = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.line_end = line_end[0] if len(line_end) == 1 else None

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def _encode_part(self, part: str) -> bytes:
        """Token ids of text that the tokenizer does not split, by its own model but without its text alignment."""
        shown = part.encode().decode("latin-1").translate(self.letters)
        return array(self.dtype.char, [t.id for t in self.tokenizer.model.tokenize(shown)]).tobytes()

    def _encode_word(self, word: str, space: str = " ") -> bytes:
        """Token ids of `space` and a short piece of text. A word with punctuation after it often has a known stem."""
        stem = word.rstrip(string.punctuation)
        if stem.isalpha() and (stem.isascii() or max(stem) < "\u0250"):
            ids = self.words.get(stem) if space else None
            if ids is None:
                ids = self._encode_part(space + stem)
            return ids if len(stem) == len(word) else ids + self._encode_end(word[len(stem) :])
        if word and max(word) >= "\u0250":  # where versions of the character tables may disagree
            return self._encode(space + word)
        return b"".join(map(self._encode_part, self.split(space + word)))

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Token ids of each word with a space before it. Many words are encoded as one text, a line for each."""
        out: list[bytes] = []
        for lo in range(0, len(words), WORDS_AT_ONCE):
            part = words[lo : lo + WORDS_AT_ONCE]
            simple = [w for w in part if w and w.isprintable()]  # so without white space, which could join the line's end
            text = "".join(f" {w}\n" for w in simple) + " ."
            if self.line_end is None or any(t in text for t in self.special):
                out += map(self._encode_word, part)
                continue
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)
            ends = np.flatnonzero(ids == self.line_end).tolist()
            content, size = ids.tobytes(), self.dtype.itemsize
            lines = iter([content[a * size : b * size] for a, b in zip([0, *(n + 1 for n in ends)], ends, strict=False)])
            out += [next(lines) if w and w.isprintable() else self._encode_word(w) for w in part]
        return out

    def _encode_end(self, marks: str) -> bytes:
        if marks not in self.ends:
            if len(self.ends) > REMEMBERED // 100:
                self.ends = {}
            self.ends[marks] = self._encode_part(marks)
        return self.ends[marks]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text, without special tokens. Null counts as empty."""
        texts = [t or "" for t in texts]
        plain = [self._is_plain(t) for t in texts]
        by_word = iter(self._encode_by_word([t for t, p in zip(texts, plain, strict=True) if p]))
        return [next(by_word) if p else np.frombuffer(self._encode(t), self.dtype) for t, p in zip(texts, plain, strict=True)]

    def _encode_by_word(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of plain texts. Arrow numbers their distinct words and strings the words' ids together."""
        if not texts:
            return []
        split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        bounds = split.offsets.to_numpy()
        words = split.values.dictionary_encode()
        distinct, places = words.dictionary.to_pylist(), words.indices.to_numpy().copy()
        firsts = [self._encode_word(distinct[n], "") for n in places[bounds[:-1]]]  # no space before these
        places[bounds[:-1]] = np.arange(len(distinct), len(distinct) + len(texts))
        found = [*map(self.words.get, distinct)]
        new = [n for n, ids in enumerate(found) if ids is None]
        for n, ids in zip(new, self._encode_words([distinct[n] for n in new]), strict=True):
            found[n] = ids
        if len(self.words) < REMEMBERED:
            self.words.update((distinct[n], found[n]) for n in new)
        ids = pa.array(found + firsts, pa.large_binary()).take(pa.array(places))
        _, ends, content = ids.buffers()
        ends = np.frombuffer(ends, np.int64)[bounds] // self.dtype.itemsize
        found = np.frombuffer(content or b"", self.dtype)
        return [found[a:b] for a, b in pairwise(ends)]

    def _is_plain(self, text: str) -> bool:
        if not self.by_word or text.endswith(" ") or any(" " + c in text for c in ASCII_SPACES):
            return False
        if any(t in text for t in self.special):
            return False
        return text.isascii() or not any(" " + c in text for c in OTHER_SPACES)


def encoder(path: str) -> Encoder:
    """This worker's encoder for the tokenizer in `path`."""
    return kept(f"encoder {path}", lambda: Encoder(path))


def encoded(batches, path: str):
    """The record batches in small slices, each with the token ids of its column `text`."""
    encode = encoder(path).encode
    for batch in batches:
        size = max(1, min(TEXTS_AT_ONCE, batch.num_rows * BYTES_AT_ONCE // max(1, batch["text"].nbytes)))
        for lo in range(0, batch.num_rows, size):
            part = batch.slice(lo, size)
            yield part, encode(part["text"].to_pylist())
