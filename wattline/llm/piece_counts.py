"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each
character; dynamic programming carries the best score and its number of pieces.
Texts fall into segments that no piece can cross, and each distinct segment is
solved once per worker.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from math import inf

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: What an unknown character scores below the lowest piece.
UNKNOWN_PENALTY = 10.0
#: Segments a worker remembers, and the longest of them in characters.
REMEMBERED_SEGMENTS = 1_000_000
REMEMBERED_LENGTH = 48


def load_pieces(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model file, without control, unknown and byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)))
    return [(model.id_to_piece(i), model.get_score(i)) for i in ids]


@dataclass
class PieceCounter:
    """Counts the pieces of the best segmentation.

    The best segmentation has the highest sum of scores. Of several that end at a
    character with equal scores, the one whose last piece is longest wins. A
    character outside the vocabulary counts as its UTF-8 bytes.
    """

    pieces: Sequence[tuple[str, float]]
    known: dict[str, int] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for piece, score in self.pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {piece for piece, _ in self.pieces if len(piece) == 1}
        self.unknown = min((score for _, score in self.pieces), default=0.0) - UNKNOWN_PENALTY
        long = [piece for piece, _ in self.pieces if len(piece) > 1]
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in long):
            self.segment = re.compile(r"(?s).+")
        else:
            breaks = "".join(c for c in "\n\r\t" if not any(c in piece for piece in long))
            self.segment = re.compile(f"[{breaks}]|{SPACE}*[^{SPACE}{breaks}]+|{SPACE}+" if breaks else f"{SPACE}*[^{SPACE}]+|{SPACE}+")

    def count_segment(self, segment: str) -> int:
        best, count = [0.0], [0]
        matches = self.automaton.iter(segment) if self.pieces else iter(())
        end, match = next(matches, (-1, None))
        for at, char in enumerate(segment):
            score, n = -inf, 0
            while end == at:  # longest piece first
                start = at + 1 - match[0]
                if best[start] + match[1] > score:
                    score, n = best[start] + match[1], count[start] + 1
                end, match = next(matches, (-1, None))
            if char not in self.single and best[at] + self.unknown > score:
                score, n = best[at] + self.unknown, count[at] + len(char.encode("utf-8", "surrogatepass"))
            best.append(score)
            count.append(n)
        return count[-1]

    def count(self, text: str | None) -> int:
        """Pieces of a text; none for a null or empty one."""
        if not text:
            return 0
        total, known = 0, self.known
        for segment in self.segment.findall(SPACE + text.replace(" ", SPACE)):
            n = known.get(segment)
            if n is None:
                n = self.count_segment(segment)
                if len(segment) <= REMEMBERED_LENGTH and len(known) < REMEMBERED_SEGMENTS:
                    known[segment] = n
            total += n
        return total


_counters: dict[int, PieceCounter] = {}


def count_pieces(docs: DataFrame, pieces: Sequence[tuple[str, float]], text_col: str = "text", count_col: str = "n_pieces") -> DataFrame:
    """``docs`` with the number of vocabulary pieces of each text; 0 for null and empty texts.

    The vocabulary is sent to the workers once; it is bounded by its file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(list(pieces))
    key = hash(tuple(pieces))

    @F.pandas_udf("bigint")
    def count(texts: pd.Series) -> pd.Series:
        from wattline.llm import piece_counts  # the module keeps the counter between tasks of a worker

        counter = piece_counts._counters.get(key)
        if counter is None:
            counter = piece_counts._counters[key] = PieceCounter(shared.value)
        return pd.Series([counter.count(t) for t in texts], dtype="int64")

    return docs.withColumn(count_col, count(docs[text_col]))
