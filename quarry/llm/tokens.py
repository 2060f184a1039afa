"""Whole-text token ids, with the ids of words seen before taken from memory."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Letters whose lower case and normal form are the same in every Unicode library, then ASCII marks.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")


class TextEncoder:
    """Encodes texts into little-endian unsigned 32-bit ids, without special tokens.

    A vocabulary whose tokens mark word ends drops white space, so a text's ids are
    those of its space-separated parts in a row. Parts repeat a lot: their ids are
    kept, up to ``remember`` parts, and new plain words are encoded together in one
    call. Any other vocabulary encodes each text as a whole.
    """

    def __init__(self, definition: str, remember: int = 600_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        self.remember = remember
        self.known: dict[str, bytes] = {"": b""}
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        self.by_word = bool(suffix)
        self.lowers = "Lowercase" in json.dumps(json.loads(definition)["normalizer"])
        if self.by_word:
            vocabulary = self.tokenizer.get_vocab()
            self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
            self.plain = Tokenizer.from_str(definition)
            self.plain.normalizer = None
            self.plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
            # How the vocabulary writes the bytes of the letters that aren't ASCII.
            as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
            self.letters = {ord(c): as_bytes.pre_tokenize_str(c)[0][0] for c in map(chr, range(0xC0, 0x100))}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where each text starts (one more entry: the end)."""
        texts = pc.fill_null(texts, "")
        if not self.by_word:
            ids = self._whole(texts.to_pylist())
            starts = np.concatenate(([0], np.cumsum([len(x) // 4 for x in ids], dtype=np.int64)))
            return np.frombuffer(b"".join(ids), dtype="<u4"), starts
        if len(self.known) > self.remember:
            self.known = {"": b""}
        lines = pc.replace_substring(texts.cast(pa.large_string()), "\n", " ")
        marked = pc.any(pc.match_substring(lines, "<|")).as_py()  # maybe special tokens, which are looked up as they are written
        parts = pc.split_pattern(pc.ascii_lower(lines) if self.lowers and not marked else lines, " ")
        words = parts.flatten()
        if self.lowers and marked:
            words = pc.if_else(pc.match_substring(words, "<|"), words, pc.ascii_lower(words))
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self.known.get, distinct))
        if new := [k for k, x in enumerate(ids) if x is None]:
            self._learn({distinct[k] for k in new})
            for k in new:
                ids[k] = self.known[distinct[k]]
        flat = np.frombuffer(b"".join(ids), dtype="<u4")
        size = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
        which = coded.indices.to_numpy(zero_copy_only=False)
        ends = np.concatenate(([0], np.cumsum(size[which])))
        shift = (np.cumsum(size) - size)[which] - ends[:-1]
        return flat[np.repeat(shift, size[which]) + np.arange(ends[-1])], ends[parts.offsets.to_numpy() - parts.offsets[0].as_py()]

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4").tobytes() for x in found]

    def _learn(self, parts: set[str]) -> None:
        """Remember the ids of new parts; a word and the marks that end it are encoded apart."""
        split = {part: found.groups() for part in parts if (found := PLAIN_WORD.fullmatch(part))}
        words = list({word for word, _ in split.values()}.difference(self.known))
        if words:
            line = " ".join(words)
            line = (line.lower() if self.lowers else line).translate(self.letters)
            ids = np.array(self.plain.encode_batch_fast([line], add_special_tokens=False)[0].ids, dtype="<u4")
            ends = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
            raw = ids.tobytes()
            self.known.update(zip(words, [raw[a:b] for a, b in zip([0, *ends], ends)], strict=True))
        others = list(parts.difference(split).union(marks for _, marks in split.values()).difference(self.known))
        self.known.update(zip(others, self._whole(others), strict=True))
        self.known.update((part, self.known[word] + self.known[marks]) for part, (word, marks) in split.items() if marks)


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> TextEncoder:
    """The encoder of this process, so that the tasks a worker runs one after another share what it remembers."""
    return TextEncoder(definition)
