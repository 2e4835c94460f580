"""SentencePiece encoding and decoding over a trie of distinct words.

Text is marked the SentencePiece way: one mark ``▁`` in front, and one for each space.
No piece runs from a letter into a mark, so a text splits into marked words that are
encoded on their own, each distinct one once per batch.

The distinct words of a batch are sorted, which lays them out as a depth-first walk of
their trie. The walk keeps the forward state of each prefix: where the last piece of
the prefix's best encoding starts. A word takes over the states of the prefix that it
shares with the word before, computes the rest, and follows the states back.

For a byte-pair model the best encoding is the one that its merges give. Every prefix of
pieces in it is itself the merged form of the text it covers, so a piece can extend the
best encoding of a prefix exactly if merging it with that encoding's last piece leaves
both as they are. One piece alone passes this test at each position.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
MARKED_WORD = re.compile(f"{MARK}+[^{MARK}]*")
#: Piece pairs whose test is remembered by a task; the memory is emptied when full.
REMEMBERED = 2_000_000


def marked_words(text: str) -> list[str]:
    """The marked words of a text, each without its first mark."""
    if MARK in text or "  " in text or text[0] == " " or text[-1] == " ":
        return [w[1:] for w in MARKED_WORD.findall(MARK + text.replace(" ", MARK))]
    return text.split(" ")


class PieceModel:
    """The pieces of a SentencePiece byte-pair model with byte fallback, as plain tables."""

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int], surfaces: list[bytes]):
        self.pieces, self.byte_ids, self.surfaces = pieces, byte_ids, surfaces
        self.longest = max(map(len, pieces))
        self.follows: defaultdict[str, dict[str, bool]] = defaultdict(dict)  # by left piece, then right piece
        self.remembered = 0

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Reads a model file; it needs to be on the machine of the caller only."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces, byte_ids, surfaces = {}, {}, []
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(piece[3:5], 16)] = i
                surfaces.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                surfaces.append(b"")
            else:
                pieces[piece] = (i, model.get_score(i))
                surfaces.append(piece.replace(MARK, " ").encode())
        if len(byte_ids) != 256:
            raise ValueError(f"{path} has no byte fallback, so texts could not be restored")
        return cls(pieces, [byte_ids[b] for b in range(256)], surfaces)

    def merged(self, text: str) -> list[str]:
        """Merges neighbours into the best-scoring piece until none is left; the leftmost of equals goes first."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.pieces.get(a + b, (0, -np.inf))[1] for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether the merges leave these two neighbouring pieces as they are; ``left`` may be empty."""
        if self.remembered >= REMEMBERED:
            self.follows.clear()
            self.remembered = 0
        self.remembered += 1
        answer = self.merged(left + right) == ([left, right] if left else [right])
        self.follows[left][right] = answer
        return answer

    def piece_ids(self, piece: str) -> Iterable[int]:
        """The id of a piece, or of each byte of an unknown character."""
        known = self.pieces.get(piece)
        return known[:1] if known else [self.byte_ids[b] for b in piece.encode()]

    def encode_sorted(self, words: Iterable[str]) -> Iterator[list[int]]:
        """The ids of each word; neighbours in ``words`` share the work on their common prefix."""
        before, starts, lasts = "", [0], [""]  # by prefix length: where its last piece starts, and that piece
        pieces, longest = self.pieces, self.longest
        for word in words:
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del starts[shared + 1 :], lasts[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for start in range(end - longest if end > longest else 0, end):
                    piece = word[start:end]
                    if piece in pieces:
                        fits = self.follows[lasts[start]].get(piece)
                        if fits or fits is None and self.stay_apart(lasts[start], piece):
                            break
                starts.append(start)  # without a break, the piece is one unknown character
                lasts.append(piece)
            before, ids, end = word, [], len(word)
            while end:
                ids.append(self.piece_ids(lasts[end]))
                end = starts[end]
            yield [i for part in reversed(ids) for i in part]

    def encode(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(offsets, ids): text k has ids[offsets[k]:offsets[k + 1]]; null and empty texts have none."""
        codes: defaultdict[str, int] = defaultdict()
        codes.default_factory = codes.__len__
        spoken, ends = [np.zeros(0, np.int64)], [0]
        for text in texts:
            words = marked_words(text) if text else []
            spoken.append(np.fromiter(map(codes.__getitem__, words), np.int64, len(words)))
            ends.append(ends[-1] + len(words))
        order = sorted(codes)
        lengths, places, flat = np.zeros(len(order) + 1, np.int64), np.zeros(len(order), np.int64), []
        for word, ids in zip(order, self.encode_sorted(MARK + w for w in order)):
            lengths[codes[word]], places[codes[word]] = len(ids), len(flat)
            flat.extend(ids)
        said = np.concatenate(spoken)
        sizes = lengths[said]
        after = np.concatenate(([0], np.cumsum(sizes)))
        ids = np.asarray(flat, np.int32)[np.repeat(places[said] - after[:-1], sizes) + np.arange(after[-1])]
        return after[ends], ids

    def decode(self, ids: Iterable[int]) -> str:
        """The text of these ids, without the mark in front."""
        return b"".join(map(self.surfaces.__getitem__, ids)).decode("utf-8", "replace")[1:]


def encode(docs: DataFrame, model: PieceModel, id_col: str = "doc_id", text_col: str = "text", verify: bool = True) -> DataFrame:
    """(id, n_tokens, token_ids, restored), one row per document.

    ``restored`` tells whether decoding the ids gives the text back exactly (a null text
    counts as empty); it fails only for texts that hold the mark itself, which decodes to
    a space. Without ``verify`` it is null.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            texts = batch.column(1).to_pylist()
            offsets, ids = model.encode(texts)
            right = None
            if verify:
                right = [model.decode(ids[a:b].tolist()) == (t or "") for t, a, b in zip(texts, offsets, offsets[1:])]
            tokens = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(offsets)), tokens, pa.array(right or [None] * len(texts), pa.bool_())],
                ["id", "n_tokens", "token_ids", "restored"],
            )

    kind = dict(docs.dtypes)[id_col]
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return slim.mapInArrow(batches, f"id {kind}, n_tokens long, token_ids array<int>, restored boolean").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, model: PieceModel, ids_col: str = "token_ids", text_col: str = "text") -> DataFrame:
    """``encoded`` with the text of its token ids as column ``text_col``; null ids give null."""

    @F.pandas_udf("string")
    def restored(ids):
        return ids.map(lambda one: None if one is None else model.decode(one.tolist()))

    return encoded.withColumn(text_col, restored(ids_col))
