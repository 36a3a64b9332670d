"""Token ids of whole texts, encoding each distinct word once per worker.

Byte-pair encoders treat the pieces between white space on their own, so a
text's ids are those of its words in a row.  Most words of a corpus repeat,
and looking one up is far cheaper than encoding it again.  Texts where a cut
at spaces could change the ids go to the tokenizer whole.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallyloom.llm.batches import ranges


def _byte_letters() -> dict[int, str]:
    """The letter by which byte-level vocabularies write each byte: itself if printable, else the next free one."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}


LETTER_OF = _byte_letters()


class WordEncoder:
    """A tokenizer file with a cache of at most about ``max_words`` encoded words."""

    def __init__(self, path: str, max_words: int = 1_200_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.max_words = max_words
        # A tokenizer that keeps white space reads a word together with the space before it.
        self.keeps_space = self._encode([" a"])[0] != self._encode(["a"])[0]
        self.signs = {sign: self._encode_piece(sign) for sign in ",."}
        self.folds_case = self._encode(["THE"]) == self._encode(["the"])
        self.direct = all(self._encode_letters(w) == self._encode([self._spaced(w)])[0] for w in ("the", "Window", "qxzRvbk", "A", "éèÉtud", "straße", "The,", "née."))
        self._clear()

    @property
    def vocabulary(self) -> int:
        return self.tokenizer.get_vocab_size()

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _spaced(self, word: str) -> str:
        return " " + word if self.keeps_space else word

    def _encode_letters(self, word: str) -> list[int]:
        """Ids of a word that ``_is_plain`` allows: its letters are one piece for the merges, a closing sign another."""
        if word[-1] in ",.":
            return self._encode_letters(word[:-1]) + self.signs[word[-1]]
        return self._encode_piece(self._spaced(word.lower() if self.folds_case else word))

    def _encode_piece(self, piece: str) -> list[int]:
        written = piece.replace(" ", "Ġ") if piece.isascii() else piece.encode().decode("latin-1").translate(LETTER_OF)
        return [token.id for token in self.tokenizer.model.tokenize(written)]

    @staticmethod
    def _is_plain(word: str) -> bool:
        """Western letters alone, or with a comma or full stop behind them."""
        letters = word[:-1] if word[-1:] in (",", ".") else word
        return letters.isalpha() and max(letters) <= "ÿ"

    def _clear(self) -> None:
        self.known: dict = {}
        self.ids = np.zeros(0, np.uint32)
        self.lengths = np.zeros(0, np.int64)
        self.starts = np.zeros(0, np.int64)

    def _learn(self, pieces: list[bytes]) -> None:
        """Encode pieces; a space before a word counts where the tokenizer reads it with the word."""
        texts = [piece.decode() for piece in pieces]
        bare = [text.removeprefix(" ") for text in texts]
        plain = [self.direct and self._is_plain(word) and (not self.keeps_space or text[0] == " ") for word, text in zip(bare, texts)]
        rest = iter(self._encode([text if self.keeps_space else word for word, text, easy in zip(bare, texts, plain) if not easy]))
        ids = [self._encode_letters(word) if easy else next(rest) for word, easy in zip(bare, plain)]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        self.starts = np.concatenate((self.starts, len(self.ids) + np.cumsum(lengths) - lengths))
        self.lengths = np.concatenate((self.lengths, lengths))
        self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(ids), np.uint32, int(lengths.sum()))))

    @staticmethod
    def _is_odd(piece: bytes) -> bool:
        """Whether white space at the ends of a piece may join with that of its neighbours."""
        if 32 < piece[-1] < 128 and (piece[0] != 32 or 32 < piece[1] < 128):
            return False
        text = piece.decode()
        return text[-1].isspace() or text[0] == " " and text[1].isspace()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and how many each text has."""
        column = pa.array(texts, pa.large_string())
        _, offsets, data = column.buffers()
        edges = np.frombuffer(offsets, np.int64)[:len(texts) + 1]
        cut = np.frombuffer(data or b"", np.uint8)[:edges[-1]] == 32
        cut[edges[:-1][np.diff(edges) > 0]] = True
        starts, pieces, number = _distinct_pieces(cut, data)
        if self.keeps_space:
            odd = np.fromiter(map(self._is_odd, pieces), bool, len(pieces))
            if odd.any():
                for text in np.unique(np.searchsorted(edges, starts[odd[number]], side="right") - 1):
                    cut[edges[text] + 1:edges[text + 1]] = False  # goes to the tokenizer whole
                starts, pieces, number = _distinct_pieces(cut, data)
        at = np.fromiter(map(self.known.get, pieces, repeat(-1)), np.int64, len(pieces))
        missing = np.flatnonzero(at < 0).tolist()
        if len(self.known) + len(missing) > self.max_words and self.known:
            self._clear()
            missing = range(len(pieces))
        at[missing] = len(self.known) + np.arange(len(missing))
        self._learn([pieces[i] for i in missing])
        at = at[number]
        lengths = self.lengths[at]
        total = np.concatenate(([0], np.cumsum(lengths)))
        return self.ids[ranges(self.starts[at], lengths)], np.diff(total[np.searchsorted(starts, edges)])


def _distinct_pieces(cut: np.ndarray, data: pa.Buffer) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Where the pieces of ``data`` start, the distinct ones, and which of these each is."""
    starts = np.flatnonzero(cut)
    ends = pa.py_buffer(np.append(starts, len(cut)))
    coded = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, ends, data]).dictionary_encode()
    return starts, coded.dictionary.to_pylist(), coded.indices.to_numpy()


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for ``path``, kept from task to task."""
    return WordEncoder(path)


def encode_documents(path: str, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the texts in a row, each text closed by ``end_id``, and the length of each with that id."""
    ids, lengths = word_encoder(path).encode(texts)
    out = np.full(len(ids) + len(texts), end_id, np.uint32)
    out[ranges(np.cumsum(lengths + 1) - lengths - 1, lengths)] = ids
    return out, lengths + 1
