"""Line-first quality rules: clean a document line by line, then judge what is left of it.

Web text mixes prose with menus, tables, slogans and notices.  Judging whole
documents first would throw good prose away with its surroundings, so every
line is judged on its own; failing lines are removed, and a document goes only
when it loses too much of its text that way or fails the basic counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hirelens.llm.arrow import map_texts
from hirelens.session import ship_package

#: Marks that end a sentence in Latin, Chinese, Indian, Arabic, Armenian and Ethiopic text, and closing marks that may follow them.
SENTENCE_END = re.compile(r"[.!?…。！？:;।॥؟۔։።][\"'»”’)\]]*(?:\s|$)")
SEPARATORS = re.compile(r"\s(?:\||»|›|•|·|>|::)(?:\s|$)")
BOILERPLATE = re.compile(
    r"all rights reserved|terms of (?:use|service)|privacy policy|cookie policy|accept (?:all )?cookies"
    r"|enable javascript|lorem ipsum|click here|sign up for our newsletter|skip to (?:main )?content"
    r"|licensed under|released under the",
    re.IGNORECASE,
)
SYMBOLS = b"#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: A document is rejected when failing lines held more than this share of its characters.
MAX_LOST_SHARE = 0.5

COLUMNS = [
    ("n_words", "long"), ("word_chars", "long"), ("n_symbols", "long"), ("n_dup_lines", "long"),
    ("n_repeat_words", "long"), ("base_failed", "boolean"), ("kept", "boolean"),
    ("lost_chars", "long"), ("clean_text", "string"),
]


def line_fails(line: str) -> bool:
    """Whether a line with at least one word is something else than running text.

    Fails: no sentence end anywhere (punctuation), three or more menu or table
    separators (navigation), a short legal or site notice (boilerplate), more
    symbols than a tenth of the words would carry, or mostly capitals.
    """
    if not SENTENCE_END.search(line):
        return True
    words = line.count(" ") + 1
    if len(SEPARATORS.findall(line)) >= 3:
        return True
    if words <= 20 and BOILERPLATE.search(line):
        return True
    raw = line.encode("utf-8", "surrogatepass")
    if len(raw) - len(raw.translate(None, SYMBOLS)) > max(3, words // 3):
        return True
    return words >= 5 and line.upper() == line and line.lower() != line


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a run of ``WINDOW`` words occurring at least twice in the document."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + h[k : k + n]
    order = np.argsort(mixed, kind="stable")
    ranked = mixed[order]
    equal = ranked[1:] == ranked[:-1]
    if not equal.any():
        return 0
    repeated = np.zeros(n, bool)
    repeated[order[1:][equal]] = True
    repeated[order[:-1][equal]] = True
    covered = np.zeros(len(words), bool)
    for k in range(WINDOW):
        covered[k : k + n] |= repeated
    return int(covered.sum())


def judge(text: str | None) -> tuple:
    """The values of ``COLUMNS`` for one text; null counts as a text without words."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()  # bytes split on ASCII white space only
    word_bytes = sum(map(len, words))
    word_chars = len(text) - (len(raw) - word_bytes)
    n_symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    seen: set[str] = set()
    keep: list[str] = []
    dup = lost = total = 0
    for line in text.split("\n"):
        if not line.strip(" \t\n\r\x0b\x0c"):
            keep.append(line)
            continue
        total += len(line)
        if line in seen:
            dup += 1
        seen.add(line)
        if line_fails(line):
            lost += len(line)
        else:
            keep.append(line)
    repeats = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * len(words)
    kept = not failed and lost <= MAX_LOST_SHARE * total
    clean = text if not lost else "\n".join(keep)
    return len(words), word_chars, n_symbols, dup, repeats, failed, kept, lost, clean


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_text: bool = True) -> DataFrame:
    """Counts and verdict per document: ``id_col`` and ``COLUMNS``.

    Every input row gives one row, repeated rows included.  A null or empty
    text has no words, so it fails.  ``clean_text`` is the text without its
    failing lines; ``with_text=False`` leaves it out.  Columns of the input
    other than the two named are ignored.
    """
    columns = COLUMNS if with_text else COLUMNS[:-1]

    def start():
        return lambda texts: list(zip(*[judge(t)[: len(columns)] for t in texts], strict=True)) or [[] for _ in columns]

    return map_texts(docs, text_col, [id_col], columns, start)


def clean_documents(docs: DataFrame, text_col: str = "text", length_col: str | None = None) -> DataFrame:
    """The documents that pass, with all their columns and without their failing lines.

    ``length_col``, when given, is rewritten to the new length in code points.
    """
    ship_package(docs.sparkSession)
    schema = docs.schema
    at = schema.names.index(text_col)
    length_at = schema.names.index(length_col) if length_col else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [judge(t) for t in batch.column(at).to_pylist()]
            arrays = list(batch.columns)
            arrays[at] = pa.array([f[-1] for f in found], type=arrays[at].type)
            if length_at is not None:
                arrays[length_at] = pa.array([len(f[-1]) for f in found], type=arrays[length_at].type)
            out = pa.RecordBatch.from_arrays(arrays, names=schema.names)
            yield out.filter(pa.array([f[6] for f in found], type=pa.bool_()))

    return docs.mapInArrow(run, schema)
