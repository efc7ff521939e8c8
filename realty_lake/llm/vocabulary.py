"""Subword vocabularies read from tokenizer files, and merging of single words.

Vocabularies are never trained here.  A word is merged by the byte-pair rules of
the file: ids are in merge order, so the lowest id is always the next merge.
"""

from __future__ import annotations

import json
import os

import tiktoken

#: Marks a word's end inside a merge rule; this byte never occurs in UTF-8.
END_OF_WORD = b"\xff"


def byte_of_char() -> dict[str, int]:
    """The byte each printable stand-in character of a byte-level vocabulary means."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """``ids`` maps each token's bytes to its id, ``special`` each special token's text to its id."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, chars = spec["model"], byte_of_char()
        suffix = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids: dict[bytes, int] = {}
        for token, i in model["vocab"].items():
            if token not in self.special:
                ends = bool(suffix) and token.endswith(suffix)
                body = token[: -len(suffix)] if ends else token
                self.ids[bytes(chars[c] for c in body) + (END_OF_WORD if ends else b"")] = i
        merged = [model["vocab"]["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{path}: ids are not in merge order")
        self.size = max([*self.ids.values(), *self.special.values()]) + 1
        self.id_type = "<u2" if self.size <= 1 << 16 else "<u4"

    def merger(self, pattern: str = ".+") -> tiktoken.Encoding:
        """Merges words: ``encode_ordinary`` first splits a text by ``pattern``."""
        return tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=self.ids, special_tokens={})


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A file in the tokenizer folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
