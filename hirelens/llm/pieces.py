"""SentencePiece encoding and decoding with an Aho-Corasick automaton and one dynamic-programming pass.

The automaton reports, at every position, all vocabulary pieces that end
there.  The pass keeps the best way to reach each position: for a merge-ranked
vocabulary exactly one last piece is right, namely the one that stands beside
the best piece before it without the merge ranks joining them differently.  So
one sweep over the text gives the same pieces as running all merges.  For a
vocabulary of scored pieces it is the piece that gives the highest sum of scores.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable
from functools import cached_property

import ahocorasick
import numpy as np
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as model_format

from hirelens.llm.arrow import map_texts

MARK = "▁"
#: Spaces with the word that follows: no piece reaches across two of these.
UNITS = re.compile(" +[^ ]*")
#: Distinct words and piece pairs a task remembers before it starts afresh; bounds memory, never results.
REMEMBERED = 300_000
#: What a character outside the vocabulary costs beyond the lowest piece score, as the library sets it.
UNKNOWN_PENALTY = 10.0
#: What decoding writes for the unknown piece, and the byte, never part of a text, that holds its place until then.
UNKNOWN_TEXT, UNKNOWN_BYTE = " ⁇ ".encode(), b"\xff"


class Neighbours(dict):
    """Whether a piece may follow the one before it, by (before, piece), as ``fits`` tells."""

    def __init__(self, fits: Callable[[str, str], bool]):
        super().__init__()
        self.fits = fits

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) >= REMEMBERED:
            self.clear()
        self[pair] = found = self.fits(*pair)
        return found


class PieceCodec(dict):
    """Encoder and decoder of one merge-ranked vocabulary; as a dict, the packed ids of each word and the space before it."""

    def __init__(self, model: bytes):
        super().__init__()
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_of: list[bytes] = []
        self.byte_ids = [0] * 256
        self.rank: dict[str, float] = {}
        self.id_of: dict[str, int] = {}
        for i in range(sp.get_piece_size()):
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes_of.append(bytes([int(piece[3:5], 16)]))
                continue
            self.bytes_of.append(b"" if sp.is_control(i) else piece.replace(MARK, " ").encode("utf-8"))
            if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)):
                self.rank[piece] = -sp.get_score(i) if len(piece) > 1 else -1.0
                self.id_of[piece] = i
        self.letters = {p for p in self.rank if len(p) == 1}
        self.unknown = re.compile("([^" + "".join(map(re.escape, self.letters)) + "])")
        #: The two halves that each piece's last merge joins.
        self.halves: dict[str, tuple[str, str]] = {}
        self.beside = Neighbours(self.fits)

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """All pieces of several characters that their own merges lead to."""
        found = ahocorasick.Automaton()
        for piece in self.rank:
            if len(piece) > 1 and self._merges_to_itself(piece):
                found.add_word(piece, piece)
        found.make_automaton()
        return found

    def merge(self, text: str) -> list[list[str]]:
        """The states of ``text`` as neighbours join by merge rank, the leftmost first among equals."""
        states = [list(text)]
        while len(parts := states[-1]) > 1:
            best, at = min((self.rank.get(a + b, float("inf")), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if best == float("inf"):
                break
            states.append([*parts[:at], parts[at] + parts[at + 1], *parts[at + 2 :]])
        return states

    def _merges_to_itself(self, piece: str) -> bool:
        states = self.merge(piece)
        if len(states[-1]) == 1:
            self.halves[piece] = tuple(states[-2])
        return len(states[-1]) == 1

    def fits(self, left: str, right: str) -> bool:
        """Whether two pieces stay as they are when they stand side by side.

        Takes back the later of their last merges, again and again, and looks
        whether the two parts that then face each other would have merged
        before the step taken back.
        """
        if left[-1] == MARK:  # pieces of spaces only share one rank, so only their order decides
            return self.merge(left + right)[-1] == [left, right]
        rank, limit = self.rank, float("inf")
        while True:
            if rank.get(left + right, limit) < limit:
                return False
            a, b = rank[left], rank[right]
            if a < 0 and b < 0:
                return True
            if a > b:
                limit, left = a, self.halves[left][1]
            else:  # of two equal merges the left one comes first, here the one across the border
                limit, right = b + 0.5, self.halves[right][0]

    def __missing__(self, word: str) -> bytes:
        unit = MARK + word.replace(" ", MARK)
        if self.letters.issuperset(unit):
            ids = self._best_pieces(unit)
        else:
            ids = []
            for k, part in enumerate(self.unknown.split(unit)):
                ids += [self.byte_ids[b] for b in part.encode("utf-8")] if k % 2 else self._best_pieces(part)
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = packed = array("i", ids).tobytes()
        return packed

    def _best_pieces(self, unit: str) -> list[int]:
        last = ["", *unit]  # the best piece that ends at each position: its character alone, unless a longer one fits
        beside, id_of, done = self.beside, self.id_of, -1
        for end, piece in self.automaton.iter(unit):
            if end != done:
                before = last[end + 1 - len(piece)]
                if not before or beside[before, piece]:
                    last[end + 1], done = piece, end
        ids, at = [], len(unit)
        while at:
            piece = last[at]
            ids.append(id_of[piece])
            at -= len(piece)
        ids.reverse()
        return ids

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        text = text.replace(MARK, " ")
        words = text.split(" ")
        if "" in words:  # several spaces in a row, or some at an end
            words = [unit[1:] for unit in UNITS.findall(" " + text)]
        return memoryview(b"".join(map(self.__getitem__, words))).cast("i").tolist()

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


class ScoredPieceCodec:
    """Encoder and decoder of a unigram vocabulary: the pieces of a text are those with the highest sum of scores.

    Each position keeps the best sum that reaches it, in single precision like
    the library, so that long texts give the same pieces.  The longest piece
    wins a tie.
    """

    def __init__(self, model: bytes):
        parsed = model_format.ModelProto.FromString(model)
        kind = model_format.ModelProto.SentencePiece
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.rules = parsed.normalizer_spec
        self.unknown_id = self.library.unk_id()
        self.byte_ids: dict[int, int] = {}
        self.bytes_of: list[bytes] = []
        normal = [p.score for p in parsed.pieces if p.type == kind.NORMAL] or [0.0]
        self.automaton = ahocorasick.Automaton()
        letters, used = set(), set()
        for i, p in enumerate(parsed.pieces):
            if p.type == kind.BYTE:
                self.byte_ids[int(p.piece[3:5], 16)] = i
                self.bytes_of.append(bytes([int(p.piece[3:5], 16)]))
                continue
            self.bytes_of.append({kind.CONTROL: b"", kind.UNKNOWN: UNKNOWN_BYTE}.get(p.type, p.piece.replace(MARK, " ").encode("utf-8")))
            if p.type in (kind.NORMAL, kind.USER_DEFINED):
                given = p.type == kind.USER_DEFINED
                # as the library scores given symbols: by their bytes alone
                score = 0.1 * len(p.piece.encode("utf-8")) - 0.1 if given else p.score
                self.automaton.add_word(p.piece, (len(p.piece), score, i))
                used.update(p.piece)
                if len(p.piece) == 1:
                    letters.add(p.piece)
        #: Stands for all characters that no piece holds.
        self.stranger = next(c for c in map(chr, range(len(used) + 1)) if c not in used)
        for c in used - letters | {self.stranger}:
            self.automaton.add_word(c, (1, min(normal) - UNKNOWN_PENALTY, None))
        self.automaton.make_automaton()
        self.strange = re.compile("[^" + "".join(map(re.escape, used)) + "]") if used else re.compile("(?s:.)")

    def encode(self, text: str) -> list[int]:
        text = self.library.normalize(text)
        best = array("f", [0.0]) + array("f", [float("-inf")]) * len(text)
        last: list[tuple] = [()] * (len(text) + 1)
        for end, found in self.automaton.iter(self.strange.sub(self.stranger, text)):
            score = best[end + 1 - found[0]] + found[1]
            if score > best[end + 1]:
                best[end + 1], last[end + 1] = score, found
        ids: list[int] = []
        at, after_unknown = len(text), False
        while at:
            size, _, piece = last[at]
            at -= size
            if piece is not None:
                ids.append(piece)
            elif self.byte_ids:
                ids += [self.byte_ids[b] for b in reversed(text[at].encode("utf-8"))]
            elif not after_unknown:  # neighbouring unknown characters are one piece
                ids.append(self.unknown_id)
            after_unknown = piece is None
        ids.reverse()
        return ids

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.bytes_of.__getitem__, ids))
        if self.rules.remove_extra_whitespaces:
            text = text.lstrip(b" ")
        elif self.rules.add_dummy_prefix:
            text = text.removeprefix(b" ")
        return text.replace(UNKNOWN_BYTE, UNKNOWN_TEXT).decode("utf-8", "replace")


def read_model(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def codec_of(model: bytes) -> PieceCodec | ScoredPieceCodec:
    """The codec for a model file's kind of vocabulary; ``ValueError`` for those that only split words or characters."""
    kinds = model_format.TrainerSpec
    kind = model_format.ModelProto.FromString(model).trainer_spec.model_type
    if kind not in (kinds.BPE, kinds.UNIGRAM):
        raise ValueError(f"cannot encode with a vocabulary of type {kinds.ModelType.Name(kind)}")
    return PieceCodec(model) if kind == kinds.BPE else ScoredPieceCodec(model)


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``token_ids``, ``n_tokens`` and ``round_trip`` for every document.

    The ids are those of the ``sentencepiece`` library without begin or end
    pieces.  ``round_trip`` tells whether decoding them gives the text back:
    not for a text that holds the space mark itself, nor where the model
    rewrites texts or lacks a character.  Null and empty texts have no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_model(model_file))

    def start():
        codec = codec_of(shared.value)

        def apply(texts):
            kept, same = [], []
            for text in texts:
                ids = codec.encode(text or "")
                same.append(codec.decode(ids) == (text or ""))
                kept.append(np.array(ids, np.int32))  # a batch holds many ids: four bytes each
            return kept, list(map(len, kept)), same

        return apply

    return map_texts(docs, text_col, [id_col], [("token_ids", "array<int>"), ("n_tokens", "long"), ("round_trip", "boolean")], start)


def decode_documents(encoded: DataFrame, model_file: str, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """``id_col`` and the decoded ``text``; a null list decodes to the empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_model(model_file))

    def start():
        codec = codec_of(shared.value)
        return lambda lists: [[codec.decode(i or []) for i in lists]]

    return map_texts(encoded, ids_col, [id_col], [("text", "string")], start)
