"""Token ids of many texts with a public tokenizer file.

Both supported kinds of vocabulary split a text at white space before anything else, so
the ids of a text are those of its chunks, one after another.  A chunk starts at a space
or a line break.  Chunks repeat far more often than texts do; each is encoded once and
then looked up.  Arrow finds the distinct chunks of a batch of texts and puts their ids
together again, so Python handles each distinct chunk once a batch.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice, pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHED_CHUNKS = 500_000
BATCH_BYTES = 2 << 20

#: A longer run of white space may be one token, and so may one at the end.
_JOINED_SPACE = re.compile(r"\s\s\s|\s\s\Z")

#: New chunks are encoded as one text, parted by this word; chunks that hold it or white space go alone.
_PARTING = "0"
_ALONE = re.compile(rf"\s|{_PARTING}|\A\Z")

#: Plain chunks are a word of these letters, perhaps after a line break or before a stop.  No letter changes the next one.
_LETTERS = "".join(x for x in map(chr, range(256)) if x.isalpha() and x not in "ªµº")
_STOPS = ".,;:!?"
_PLAIN = re.compile(rf"(\n?)([{_LETTERS}]+)([{_STOPS}]?)")


class Encoder:
    """Encodes texts to the little-endian unsigned 32-bit ids of ``tokenizer_file``.

    No special tokens are added.  Where a text holds the name of one, that name is one token, as in the library.
    """

    def __init__(self, tokenizer_file: str, end_id: int | None = None):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._named = [x.content for x in self._tokenizer.get_added_tokens_decoder().values()]
        self._parting = self._tokenizer.encode(f" {_PARTING}", add_special_tokens=False).ids
        self._tokenize = self._tokenizer.model.tokenize
        self._signs = dict(zip(["", "\n", *_STOPS], self._ids(["", "\n", *_STOPS]), strict=True))
        self._opening, self._letters = self._spelling()
        self._end = b"" if end_id is None else np.uint32(end_id).tobytes()
        self._first: dict[str, bytes] = {"": b""}
        self._later: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4").tobytes() for x in found]

    def _pieces(self, text: str) -> list[str]:
        """The pieces of a text as the vocabulary spells them."""
        normalizer, splitter = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        return [x for x, _ in splitter.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)]

    def _spelling(self) -> tuple[str, dict[int, str] | None]:
        """How the vocabulary spells the space before a word, and each letter; None if plain chunks don't split into word and signs."""
        if self._tokenizer.pre_tokenizer is None:
            return "", None
        letters = {ord(x): "".join(self._pieces(x)) for x in _LETTERS}
        word = _LETTERS.translate(letters)
        opening = "".join(self._pieces(f" {_LETTERS}")).removesuffix(word)
        for before, after in product((" ", "\n", ""), ("", *_STOPS)):
            parts = [*self._pieces(before if before == "\n" else ""), opening + word if before == " " else word, *self._pieces(after)]
            if [x for x in parts if x] != self._pieces(before + _LETTERS + after):
                return "", None
        return opening, letters

    def _plain(self, known: dict[str, bytes], chunk: str) -> bytes | None:
        """The ids of a plain chunk, put together from those of its word and its signs; None for other chunks."""
        if self._letters is None or not (found := _PLAIN.fullmatch(chunk)):
            return None
        line, word, stop = found.groups()
        ids = known.get(word) if stop and not line else None
        if ids is None:
            opening = "" if line or known is self._first else self._opening
            pieces = [x.id for x in self._tokenize(opening + word.translate(self._letters))]
            ids = struct.pack(f"<{len(pieces)}I", *pieces)
            if stop and not line:
                known[word] = ids
        return self._signs[line] + ids + self._signs[stop] if line or stop else ids

    def _joined(self, words: list[str]) -> list[bytes]:
        ids = np.frombuffer(self._ids([f" {_PARTING} ".join(["", *words, ""])])[0], dtype="<u4")
        cuts = (np.flatnonzero(ids == self._parting[0]) * 4).tolist()
        data = ids.tobytes()
        return [data[a + 4:b] for a, b in zip(cuts, cuts[1:], strict=False)]

    def _learn(self, known: dict[str, bytes], wanted: list[str]) -> list[bytes]:
        """The ids of the wanted chunks; those not in ``known`` are encoded and added to it."""
        if len(known) > CACHED_CHUNKS:  # the first half was met first, so it holds the frequent chunks
            kept = list(islice(known.items(), CACHED_CHUNKS // 2))
            known.clear()
            known.update(kept)
        missing = []
        for x in sorted({x for x in wanted if x not in known}, key=len):  # a word comes before the same word with a stop
            if (ids := self._plain(known, x)) is None:
                missing.append(x)
            else:
                known[x] = ids
        alone = missing if known is self._first else [x for x in missing if len(self._parting) != 1 or _ALONE.search(x)]
        space = "" if known is self._first else " "
        known.update(zip(alone, self._ids([x if x[:1] == "\n" else space + x for x in alone]), strict=True))
        if words := [x for x in missing if x not in known]:
            known.update(zip(words, self._joined(words), strict=True))
        return [known[x] for x in wanted]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as bytes, followed by the end id if there is one."""
        if not texts:
            return []
        whole = [i for i, t in enumerate(texts) if _JOINED_SPACE.search(t) or any(x in t for x in self._named)]
        found = dict(zip(whole, self._ids([texts[i] for i in whole]), strict=True))
        rest = pa.array(["" if i in found else t for i, t in enumerate(texts)], pa.large_string())
        chunks = pc.split_pattern(pc.replace_substring(rest, "\n", " \n"), " ")
        bounds, chunks = chunks.offsets.to_numpy(), chunks.flatten()
        later = np.ones(len(chunks), dtype=bool)
        later[bounds[:-1]] = False  # a text's first chunk has no space before it
        places, ids = np.empty(len(chunks), dtype=np.int64), []
        for known, chosen in ((self._first, ~later), (self._later, later)):
            distinct = chunks.filter(pa.array(chosen)).dictionary_encode()
            places[chosen] = distinct.indices.to_numpy() + len(ids)
            ids += self._learn(known, distinct.dictionary.to_numpy(zero_copy_only=False).tolist())
        joined = pa.array(ids, pa.large_binary()).take(pa.array(places))
        _, ends, data = joined.buffers()
        cuts = np.frombuffer(ends, dtype=np.int64)[bounds].tolist()
        view = memoryview(data or b"")
        return [b"".join((found.get(i, view[a:b]), self._end)) for i, (a, b) in enumerate(pairwise(cuts))]

    def batches(self, texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[bytes]:
        """The ids of every text of a column in order; null counts as empty.  Larger batches take less time and more memory."""
        texts = texts.fill_null("")
        batch = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // batch_bytes
        for a, b in pairwise([0, *(np.flatnonzero(np.diff(batch)) + 1).tolist(), len(texts)]):
            yield from self.encode(texts[a:b].to_pylist())
            # the worker lives on between tasks, and Arrow would keep the memory of its largest batch
            pa.default_memory_pool().release_unused()


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str, end_id: int | None = None) -> Encoder:
    """One encoder a worker process, so that later tasks find its chunks known."""
    return Encoder(tokenizer_file, end_id)
