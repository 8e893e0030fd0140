"""SentencePiece encoding by streaming Viterbi, and decoding, for whole texts.

Every position of a text keeps the best way to reach it and the piece that
ends there. Pieces have a longest length, so only that many positions stay in
the window; whenever all ways that are still alive run through one position,
the pieces up to it are final and leave the window. Memory does not grow with
the text.

For a unigram model the best way has the highest summed piece score. A BPE
model has merge ranks instead of probabilities; there a piece may follow
another only if the model's merges would leave the two apart. This admits just
one way to each position, the one the merges produce.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from courtline.session import ship_code

SPACE = "▁"
# Between a character and a following space no piece continues; stretches between such places repeat.
STRETCH = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# Most models have no piece of both letters and punctuation either; words alone repeat more often.
# Underscores and raised digits go with punctuation.
WORD = re.compile(rf"{SPACE}*(?:[^\W_¹²³]+|(?:(?!{SPACE})[\W_¹²³])+)|{SPACE}+")
REMEMBERED = 300_000
# Length of the window, in longest pieces, at which the ways are followed back to where they meet.
WINDOW = 8
UNRANKED = float("inf")
NO_PIECE = -1e6  # score of a character that has no piece
UNKNOWN = object()


def model_path(folder: str | None = None) -> str:
    """The 32k model in ``folder`` (TOKENIZER_DIR if not given)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceCoder:
    """Encoder and decoder for one SentencePiece model file.

    Text is taken as it is, with a space put before it; the file's own
    normalisation rules are not applied. Characters without a piece are coded as bytes.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.texts = [model.id_to_piece(i) for i in ids]
        self.bytes = {int(self.texts[i][3:5], 16): i for i in ids if model.is_byte(i)}
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)}
        self.ids = {self.texts[i]: i for i in ids if i not in special}
        # What each id stands for; control and unknown ids for nothing.
        self.raw = [b"" if i in special else text.encode() for i, text in enumerate(self.texts)]
        for byte, i in self.bytes.items():
            self.raw[i] = bytes([byte])
        self.scores = {self.texts[i]: model.get_score(i) for i in ids if i not in special}
        # Score of every piece, None for what only begins one. Every character can stand alone.
        begun = {piece[:n]: None if n > 1 else NO_PIECE for piece in self.ids for n in range(1, len(piece))}
        self.known = begun | self.scores
        # BPE scores are the negated merge ranks: whole numbers.
        self.merges = all(score == int(score) for score in self.scores.values())
        # What texts can be cut into without cutting a piece, if anything.
        self.cut = next((cut for cut in (WORD, STRETCH) if all(map(cut.fullmatch, self.ids))), None)
        self.ranks = {piece: -score for piece, score in self.scores.items()}
        self.longest = max(map(len, self.ids), default=1)
        self.growth = lru_cache(None)(self._growth)  # at most one entry a piece, and one a single character
        self.apart = lru_cache(REMEMBERED)(self._apart)
        search = self._short_viterbi if self.merges else self._viterbi
        self.stretch = lru_cache(REMEMBERED)(lambda text: tuple(search(text)))

    def _growth(self, piece: str) -> tuple[list[tuple[float, str]], list[tuple[float, str]]]:
        """How the first and the last part of ``piece`` grow while its characters are
        merged by rank: (rank of the merge, the part after it), for both ends."""
        rank = self.ranks.get
        parts, first, last = [*piece], [], []
        while len(parts) > 1:
            ranked = [rank(a + b, UNRANKED) for a, b in zip(parts, parts[1:])]
            best = min(ranked)
            if best == UNRANKED:
                break
            i = ranked.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            first.append((best, parts[0]))
            last.append((best, parts[-1]))
        done = (UNRANKED, "")
        return [*first, done], [*last, done]

    def _apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces by rank never joins the two.

        Each piece merges as it does alone until the parts at the border join,
        so only these parts are followed. Of equal ranks the leftmost is merged first.
        """
        rank = self.ranks.get
        ours, theirs = self.growth(left)[1], self.growth(right)[0]
        a, b, i, j = left[-1], right[0], 0, 0
        border = rank(a + b, UNRANKED)
        while True:
            next_left, next_right = ours[i][0], theirs[j][0]
            if border < next_left and border <= next_right:
                return False
            if next_left <= next_right:
                if next_left == UNRANKED:
                    return True
                part, i = ours[i][1], i + 1
                if part == a:
                    continue
                a = part
            else:
                part, j = theirs[j][1], j + 1
                if part == b:
                    continue
                b = part
            border = rank(a + b, UNRANKED)

    def _viterbi(self, text: str) -> Iterator[int]:
        """Ids of ``text``, yielded as soon as they are certain."""
        # For the reached positions from ``done`` on: the piece that ends there, and the score so far.
        ways, totals = {0: ""}, {0: 0.0}
        done = furthest = 0
        length, merges, apart, score = len(text), self.merges, self.apart, self.known.get
        for at in range(length):
            if at == furthest > done:
                # No piece crosses this position: all ways run through it.
                yield from self._committed(ways, done, at)
                ways, totals, done = {at: ways[at]}, {at: totals.get(at, 0.0)}, at
            elif at - done >= WINDOW * self.longest:
                shared = self._shared(ways, at, furthest)
                if shared > done:
                    yield from self._committed(ways, done, shared)
                    ways = {place: piece for place, piece in ways.items() if place >= shared}
                    totals, done = {place: totals[place] for place in totals if place >= shared}, shared
            before = ways.get(at)
            if before is None:
                continue
            for end in range(at + 1, length + 1):
                piece = text[at:end]
                own = score(piece, UNKNOWN)
                if own is None:
                    continue
                if own is UNKNOWN:
                    if end > at + 1:
                        break
                    own = NO_PIECE
                if merges:
                    if end in ways or (before and not apart(before, piece)):
                        continue
                else:
                    total = totals[at] + own
                    if end in ways and total <= totals[end]:
                        continue
                    totals[end] = total
                ways[end] = piece
                if end > furthest:
                    furthest = end
        yield from self._committed(ways, done, length)

    def _short_viterbi(self, text: str) -> list[int]:
        """:meth:`_viterbi` of a BPE model for a text so short that all its positions are
        kept. Without scores and a window it is a third faster."""
        length, apart, score = len(text), self.apart, self.known.get
        ways: list[str | None] = ["", *[None] * length]
        for at in range(length):
            before = ways[at]
            if before is None:
                continue
            for end in range(at + 1, length + 1):
                piece = text[at:end]
                own = score(piece, UNKNOWN)
                if own is None:
                    continue
                if own is UNKNOWN and end > at + 1:
                    break
                if ways[end] is None and (not before or apart(before, piece)):
                    ways[end] = piece
        return self._committed(ways, 0, length)

    @staticmethod
    def _shared(ways: dict[int, str], at: int, furthest: int) -> int:
        """The last position that all ways to the positions from ``at`` on run through."""
        alive = {place for place in range(at, furthest + 1) if place in ways}
        while len(alive) > 1:
            last = max(alive)
            alive.remove(last)
            alive.add(last - len(ways[last]))
        return alive.pop()

    def _committed(self, ways: dict[int, str] | list[str], start: int, at: int) -> list[int]:
        """The ids on the best way from ``start`` to ``at``."""
        pieces = []
        while at > start:
            pieces.append(ways[at])
            at -= len(pieces[-1])
        out: list[int] = []
        for piece in reversed(pieces):
            known = self.ids.get(piece)
            out += [known] if known is not None else [self.bytes[b] for b in piece.encode()]
        return out

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        text = SPACE + text.replace(" ", SPACE)
        if self.cut is None:
            return list(self._viterbi(text))
        out: list[int] = []
        for part in self.cut.findall(text):
            out += self.stretch(part) if len(part) <= 64 else self._viterbi(part)
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; control and unknown ids have none. Broken byte runs become U+FFFD."""
        raw = b"".join(map(self.raw.__getitem__, ids))
        text = raw.decode(errors="replace").replace(SPACE, " ")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=2)
def coder(path: str) -> PieceCoder:
    return PieceCoder(path)


def encoded(documents: DataFrame, model: str | None = None) -> DataFrame:
    """(doc_id, ids, n_ids, restored) of every row of ``documents`` (doc_id, text).

    ``restored`` tells whether decoding the ids gives back the text. It is false
    only for texts that hold the model's own space mark. NULL counts as empty: no ids.
    """
    path = model or model_path()

    def run(batches):
        pieces = coder(path)
        for batch in batches:
            texts = [text or "" for text in batch["text"].to_pylist()]
            ids = [pieces.encode(text) for text in texts]
            restored = [pieces.decode(i) == text for i, text in zip(ids, texts)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(ids, pa.list_(pa.int32())),
                    pa.array([len(i) for i in ids], pa.int64()),
                    pa.array(restored, pa.bool_()),
                ],
                names=["doc_id", "ids", "n_ids", "restored"],
            )

    ship_code(documents.sparkSession)
    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, n_ids long, restored boolean")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of all documents."""
    return encoded(spark.read.parquet(f"{data_dir}/documents.parquet"))
