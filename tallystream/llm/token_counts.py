"""Count the tokens of a SentencePiece BPE model with a finite-state transducer, without making them.

Reading one more character changes the number of tokens by an amount that depends only on the last
few characters and where tokens ended among them. Such a situation is a state; its transitions carry
the next state and the change of the count. States are compiled when a text first needs them.

The first space behind another character leads every state back to the same one, so a text is cut there:
the map of such a chunk, from any state to (state, count), is constant, equal chunks are run once, and
the maps of a text compose by one prefix sum over the chunk counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tallystream.llm.text_batches import append_columns, cut_before_spaces, sums_by_text

SPACE = "▁"
#: Compiled states are dropped and compiled anew beyond this number, which bounds a worker's memory.
MOST_STATES = 300_000


def normal_pieces(processor: sentencepiece.SentencePieceProcessor) -> dict[str, int]:
    """Ids by text of the pieces that stand for text, not for control, unknown or single bytes."""
    n = processor.get_piece_size()
    special = (processor.is_control, processor.is_unknown, processor.is_byte, processor.is_unused)
    return {processor.id_to_piece(i): i for i in range(n) if not any(is_(i) for is_ in special)}


class CountingTransducer:
    """Deterministic transducer from the characters of a text to its number of tokens.

    The model must leave texts as they are but for a space put in front, spell unknown characters as
    bytes, and have no piece with a space after another character.
    """

    def __init__(self, model: bytes) -> None:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = normal_pieces(processor)
        probe = "ﬁ  １ á "
        if processor.normalize(probe) != SPACE + probe.replace(" ", SPACE):
            raise ValueError("the model changes texts before it cuts them")
        if any(SPACE in p.lstrip(SPACE) for p in pieces) or not processor.is_byte(processor.piece_to_id("<0x00>")):
            raise ValueError("the model has pieces across words, or none for single bytes")
        self.scores = {p: processor.get_score(i) for p, i in pieces.items()}
        self.beginnings = {p[:k] for p in pieces for k in range(1, len(p))}
        self._fits: dict[tuple[str, str], bool] = {}
        self._reset()

    def _reset(self) -> None:
        # A state lists where the next token may start: the text read since then, the token that ends
        # there, and the count of tokens up to there less that of the whole text read.
        start = (("", "", 0),)
        self.states, self.numbers = [start], {start: 0}
        self.moves: list[dict[str, tuple[int, int]]] = [{}]

    def _merge(self, text: str) -> list[str]:
        """The model's tokens of a short text: the best-scored neighbours merge first, leftmost on ties."""
        parts = list(text)
        while len(parts) > 1:
            joined = [(-self.scores.get(a + b, -np.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            cost, i = min(joined)
            if cost == np.inf:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _follows(self, last: str, token: str) -> bool:
        """Whether the model keeps these two tokens apart and whole when they meet."""
        known = self._fits.get((last, token))
        if known is None:
            if len(self._fits) > 4 * MOST_STATES:
                self._fits.clear()
            known = self._fits[last, token] = self._merge(last + token) == ([last, token] if last else [token])
        return known

    def _compile(self, state: int, char: str) -> tuple[int, int]:
        """The transition of a state by a character: next state and change of the count."""
        entries = self.states[state]
        for since, last, count in entries:
            token = since + char
            if (len(token) == 1 or token in self.scores) and self._follows(last, token):
                break
        change = count + (1 if token in self.scores else len(char.encode()))
        after = tuple((s + char, t, n - change) for s, t, n in entries if s + char in self.beginnings)
        after += (("", token, 0),)
        number = self.numbers.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
            self.moves.append({})
        self.moves[state][char] = number, change
        return number, change

    def count(self, text: str) -> int:
        """Tokens of a text read from the first state."""
        if len(self.states) > MOST_STATES:
            self._reset()
        moves, state, total = self.moves, 0, 0
        for char in text:
            move = moves[state].get(char)
            if move is None:
                move = self._compile(state, char)
            state = move[0]
            total += move[1]
        return total


def count_tokens(docs: DataFrame, model: bytes, text: str = "text", output: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens that the model, given as its file's bytes, makes of each text.

    Null and empty texts have none; a text of one space has some, as the model puts a space in front.
    Begin and end tokens are not counted. Repeated rows count alike. A column that already has the
    output's name is replaced.
    """

    def prepare():
        transducer = CountingTransducer(model)

        def compute(texts: pa.StringArray, _: pa.RecordBatch) -> list[pa.Array]:
            # The model takes its own mark for a space as one, wherever it stands.
            starts, codes, words = cut_before_spaces(pc.replace_substring(texts, SPACE, " "))
            first = np.unique(codes[starts[:-1]])
            words = [w.replace(" ", SPACE) for w in words]
            for i in first:
                words[i] = SPACE + words[i] if words[i] else ""
            counts = np.fromiter(map(transducer.count, words), np.int64, len(words))
            return [pa.array(sums_by_text(counts[codes], starts))]

        return compute

    return append_columns(docs, text, {output: T.LongType()}, prepare)
