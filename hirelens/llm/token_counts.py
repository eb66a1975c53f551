"""Token counts under a byte-level BPE vocabulary, merging as little as possible.

A pre-token that is itself a vocabulary entry usually is one token, but only
if its merges do lead there.  ``whole_tokens`` settles that once for the whole
vocabulary; after that such pre-tokens are counted by a set lookup and only
the remaining ones go through the merges, once per distinct word and task.
"""

from __future__ import annotations

import re
from pathlib import Path

import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from hirelens.llm.arrow import map_texts

SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: How byte-level vocabularies cut text into pre-tokens; white space as Unicode defines it.
PRE_TOKENS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
#: White space and the word after it: no pre-token reaches across two of these.
UNITS = re.compile(rf"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: Distinct words a task remembers before it starts afresh; bounds memory, never results.
REMEMBERED = 600_000


def byte_letters() -> str:
    """The printable letter that stands for each byte 0-255 in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return "".join(chr(b) if b in printable else chr(next(rest)) for b in range(256))


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """The vocabulary strings that encode, on their own, as exactly one token."""
    byte_of = {c: b for b, c in enumerate(byte_letters())}
    found = set()
    for piece in tokenizer.get_vocab(with_added_tokens=False):
        if all(c in byte_of for c in piece) and len(tokenizer.model.tokenize(piece)) == 1:
            try:
                found.add(bytes(byte_of[c] for c in piece).decode("utf-8"))
            except UnicodeDecodeError:
                pass  # part of a character; never a pre-token of its own
    return frozenset(found)


class WordCounts(dict):
    """Tokens per unit of text, computed when first asked for."""

    def __init__(self, tokenizer: Tokenizer, whole: frozenset[str]):
        super().__init__()
        self.model, self.whole = tokenizer.model, whole
        self.letters = dict(enumerate(byte_letters()))

    def __missing__(self, unit: str) -> int:
        n = 0
        for part in PRE_TOKENS.findall(unit):
            if part in self.whole:
                n += 1
            else:
                n += len(self.model.tokenize(part.encode("utf-8").decode("latin-1").translate(self.letters)))
        if len(self) >= REMEMBERED:
            self.clear()
        self[unit] = n
        return n


def token_counts(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 1024
) -> DataFrame:
    """``id_col``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for every document.

    Counts equal those of the ``tokenizers`` library without added begin or
    end tokens; a special token's string inside a text counts as that token.
    Null and empty texts have 0 bytes and 0 tokens.
    """
    vocabulary = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(vocabulary)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, whole_tokens(tokenizer)))

    def start():
        text, whole = shared.value
        counts = WordCounts(Tokenizer.from_str(text), whole)
        cut = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None

        def count(text: str) -> int:
            parts = cut.split(text) if cut else [text]
            return len(parts) - 1 + sum(sum(map(counts.__getitem__, UNITS.findall(p))) for p in parts)

        def apply(texts):
            texts = [t or "" for t in texts]
            tokens = [count(t) for t in texts]
            return [len(t.encode("utf-8")) for t in texts], tokens, [n > limit for n in tokens]

        return apply

    columns = [("n_bytes", "long"), ("n_tokens", "long"), ("over_limit", "boolean")]
    return map_texts(docs, text_col, [id_col], columns, start)
