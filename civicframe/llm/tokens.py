"""Encode texts with a public tokenizer file, fast and exactly.

Both supported tokenizer kinds (byte-level BPE and BPE with word ends) never
merge across the border before a run of white space, so a text's ids are those
of its space-led words, one after another.  Ids of words seen before come from
a table of bounded size; the tokenizers library encodes the others.

The tokenizer file is read where the job is defined and travels with the tasks,
so workers need no copy of it.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import tiktoken

#: Unicode's White_Space, as the tokenizers' patterns read \s.
_SPACE = "\t\n\x0b\x0c\r \x85\xa0  -     　"
_WORD = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")

#: Byte-level BPE writes each byte as one character: printable ones as
#: themselves, the others from U+0100 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_CHARS = {b: b for b in _PRINTABLE} | {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in set(_PRINTABLE))}

#: Latin letters (to U+00FF) between one space character and ASCII marks.
_SIMPLE = re.compile(r"([ \n]?)([A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff]{1,64})([!-&(-/:-@\[-`{-~]{0,16})")

#: Words whose ids a worker keeps at a time, about, and the longest such word.
CACHED_WORDS = 600_000
CACHED_CHARS = 64
#: Bytes of text that a worker encodes at a time, about.
GROUP_CHARS = 1 << 20


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def letter_bpe(definition: str) -> tuple[tiktoken.Encoding, list[bytes], str]:
    """A tokenizer file's BPE model for tiktoken, which is faster on single words:
    the encoding, the file's id (4 bytes) for each of its numbers, and what to put
    after a word.

    Pieces are numbered in the order of the file's merges.  Where a word's last piece
    has a suffix, a line break stands for it; letters contain none."""
    model = json.loads(definition)["model"]
    suffix = model.get("end_of_word_suffix") or ""
    end = "\n" if suffix else ""
    byte_of = {chr(c): b for b, c in _BYTE_CHARS.items()}
    pieces = [*byte_of, *(c + suffix for c in byte_of if suffix), *("".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"])]
    numbers: dict[bytes, int] = {}
    for number, piece in enumerate(pieces):
        ends = suffix and piece.endswith(suffix)
        raw = bytes(byte_of[c] for c in (piece.removesuffix(suffix) if ends else piece)) + (end.encode() if ends else b"")
        numbers.setdefault(raw, number)
    encoding = tiktoken.Encoding("letters", pat_str=r"[\s\S]+", mergeable_ranks=numbers, special_tokens={})
    return encoding, [model["vocab"][piece].to_bytes(4, "little") for piece in pieces], end


class RecentIds(dict):
    """Ids by text, found by ``encode`` when first asked for.  When half of ``limit``
    texts are new since the last time, those not used since then are forgotten."""

    def __init__(self, encode: Callable[[str], bytes], limit: int):
        self.encode, self.limit, self.before = encode, limit, {}

    def __missing__(self, text: str) -> bytes:
        ids = self.before.get(text)
        if ids is None:
            ids = self.encode(text)
        if len(text) <= CACHED_CHARS:
            if 2 * len(self) >= self.limit:
                self.before = self.copy()
                self.clear()
            self[text] = ids
        return ids


class TextEncoder:
    """Encodes texts to unsigned 32-bit ids and decodes ids of byte-level BPE.

    Most new words are Latin letters with a space or line break before and
    marks after them, which the tokenizers split off.  Their letters go through
    :func:`letter_bpe`; every other word takes the library's whole path.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.keeps_space = self.library.normalizer is None
        self.pieces, self.piece_ids, self.word_end = letter_bpe(definition)
        self.words = RecentIds(self._encode_word, CACHED_WORDS)
        self.letters = RecentIds(self._encode_letters, CACHED_WORDS)
        self.marks = RecentIds(self.encode_whole, CACHED_WORDS // 10)

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Per text, its ids as little-endian unsigned 32-bit integers."""
        for text in texts:
            yield b"".join(map(self.words.__getitem__, _WORD.findall(text)))

    def _encode_word(self, word: str) -> bytes:
        match = _SIMPLE.fullmatch(word)
        if match is None:
            return self.encode_whole(word)
        lead, core, mark = match.groups()
        if not self.keeps_space:
            core, lead = core.lower(), ""
        elif lead == " ":
            core, lead = " " + core, ""
        return self.marks[lead] + self.letters[core] + self.marks[mark] if lead or mark else self.letters[core]

    def _encode_letters(self, core: str) -> bytes:
        return b"".join([self.piece_ids[n] for n in self.pieces.encode_ordinary(core + self.word_end)])

    @cached_property
    def _texts(self) -> list[bytes]:
        """Per id, its bytes."""
        byte_of = {chr(c): b for b, c in _BYTE_CHARS.items()}
        return [bytes(byte_of[c] for c in self.library.id_to_token(i)) for i in range(self.library.get_vocab_size())]

    def piece(self, number: int) -> bytes:
        return self._texts[number]

    def raw(self, ids: np.ndarray) -> bytes:
        """UTF-8 of byte-level BPE ids, special tokens included."""
        return b"".join(map(self._texts.__getitem__, ids.tolist()))

    def decode(self, ids: bytes) -> str:
        """Text of byte-level BPE ids, special tokens included."""
        return self.raw(np.frombuffer(ids, dtype="<u4")).decode("utf-8", errors="replace")

    def encode_whole(self, text: str) -> bytes:
        """Ids of one text, by the library alone."""
        return np.array(self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4").tobytes()


@lru_cache(maxsize=2)
def encoder(definition: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file's content."""
    return TextEncoder(definition)


def text_runs(batch, limit: int = GROUP_CHARS):
    """Cut an Arrow batch (key, text) into runs of rows with about ``limit``
    bytes of text; yields the keys and the texts (null: empty)."""
    from civicframe.llm.text_arrays import text_slices

    for first, end, _, _ in text_slices(batch.column(1), limit):
        yield batch.column(0).slice(first, end - first), [t or "" for t in batch.column(1).slice(first, end - first).to_pylist()]
