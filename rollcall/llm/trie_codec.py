"""Encode words by byte-pair merges over a trie, and decode token IDs.

Byte-pair encoding has a useful property: the encoding of a word's first n
symbols is the encoding of a shorter prefix plus one last token, and that last
token is the only one whose border with the token before it would survive the
merges. So one token per prefix describes the encodings of all prefixes. The
distinct words of a batch go into a trie, and a depth-first walk finds each
prefix's last token once, however many words share it.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Iterable
from functools import lru_cache

import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from rollcall.llm.rows import TextFunction, map_texts
from rollcall.llm.spaces import Memo
from rollcall.llm.vocabulary import Vocabulary, as_symbols, read_vocabulary, tokenizer_path

WORD_END = "</w>"
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")


def split_symbols(token: str) -> list[str]:
    """A token's byte symbols, the last one with its word end."""
    if token.endswith(WORD_END) and token != WORD_END:
        stem = token[: -len(WORD_END)]
        return [*stem[:-1], stem[-1] + WORD_END]
    return list(token)


def edges(token: str, ranks: dict[tuple[str, str], int]) -> tuple[list, list] | None:
    """What stands at a token's left and right edge while its symbols are merged.

    Each edge is a list of (part, rank of the merge that takes the part in).
    None if the token's symbols don't merge into the token itself.
    """
    parts, never = split_symbols(token), len(ranks)
    left, right = [], []
    while len(parts) > 1:
        rank, i = min((ranks.get(pair, never), i) for i, pair in enumerate(zip(parts, parts[1:])))
        if rank == never:
            return None
        if i == 0:
            left.append((parts[0], rank))
        if i == len(parts) - 2:
            right.append((parts[-1], rank))
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [*left, (token, never)], [*right, (token, never)]


class TrieEncoder:
    """Encodes sets of pieces (symbol strings) into their tokens."""

    def __init__(self, vocabulary: Vocabulary):
        self.ids, self.ranks = vocabulary.ids, vocabulary.ranks
        self.sizes = {token: len(split_symbols(token)) for token in self.ids}
        self.longest = max(self.sizes.values())
        self.edges = Memo(lambda token: edges(token, self.ranks), limit=len(self.ids))
        self.borders = Memo(self.border_holds, limit=1_000_000)

    def border_holds(self, pair: tuple[str, str]) -> bool:
        """Whether two tokens side by side stay as they are, by byte-pair merging ('' as left: the one token).

        They don't if a pair across the border merges before either part is
        taken in by its own token. Of equal pairs the leftmost merges first.
        """
        left, right = pair
        if self.edges[right] is None:
            return False
        if not left:
            return True
        return not any(
            (rank := self.ranks.get((a, b))) is not None and rank < a_taken and rank <= b_taken
            for a, a_taken in self.edges[left][1]
            for b, b_taken in self.edges[right][0]
        )

    def last_token(self, prefix: str, start: int, last: list[str]) -> str:
        """The last token of the encoding of `prefix`, not before `start`; last[n] is that of its first n symbols."""
        while (token := prefix[start:]) not in self.ids or not self.borders[last[start], token]:
            start += 1
            if not token:
                raise ValueError(f"no token of the vocabulary ends {prefix!r}")
        return token

    def encode(self, pieces: Iterable[str]) -> dict[str, list[str]]:
        """Tokens of each distinct piece."""
        root: dict = {}
        for piece in pieces:
            node = root
            for symbol in piece[:-1]:
                node = node.setdefault(symbol, {})
            node[piece[-1] + WORD_END] = piece
        encoded: dict[str, list[str]] = {}
        last = [""]
        # (prefix above, its length, node): a node is a dict of further symbols, or the piece that ends here.
        stack = [("", 0, root)]
        while stack:
            prefix, depth, node = stack.pop()
            last[depth:] = [self.last_token(prefix, max(0, depth - self.longest), last)] if depth else [""]
            start = max(0, depth + 1 - self.longest)
            for symbol, child in node.items():
                if isinstance(child, dict):
                    stack.append((prefix + symbol, depth + 1, child))
                    continue
                token = self.last_token(prefix + symbol, start, last)
                tokens, at = [token], depth + 1 - self.sizes[token]
                while at:
                    tokens.append(last[at])
                    at -= self.sizes[last[at]]
                encoded[child] = tokens[::-1]
        return encoded


def normalise(text: str) -> str:
    """Canonical composition, then every character in lower case by itself."""
    if text.isascii():
        return text.lower()
    composed = unicodedata.normalize("NFC", text)
    # The capital sigma is the one letter whose lower case depends on its neighbours.
    return "σ".join(map(str.lower, composed.split("Σ")))


class Codec:
    """Whole texts to token IDs and back, both as printable strings."""

    def __init__(self, path: str, limit: int = 600_000):
        self.vocabulary = read_vocabulary(path)
        self.encoder = TrieEncoder(self.vocabulary)
        self.tokens = {token_id: token for token, token_id in self.vocabulary.ids.items()}
        self.tokens |= {token_id: token for token, token_id in self.vocabulary.specials.items()}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.vocabulary.specials)) + ")")
        self.limit = limit
        # Per piece: its IDs joined by spaces, and those IDs decoded.
        self.ids: dict[str, str] = {}
        self.decoded: dict[str, str] = {}

    def split(self, text: str) -> list[str]:
        """The text's pieces; special strings are pieces as they stand."""
        if not any(special in text for special in self.vocabulary.specials):
            return PIECES.findall(normalise(text))
        parts = self.specials.split(text)  # every other part is a special string
        return [piece for i, part in enumerate(parts) for piece in ([part] if i % 2 else PIECES.findall(normalise(part)))]

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens of the IDs joined by spaces, special ones included."""
        return " ".join([self.tokens[token_id] for token_id in ids])

    def learn(self, pieces: set[str]) -> None:
        """Encode the pieces that are not known yet, all in one trie."""
        if len(self.ids) + len(pieces) > self.limit:
            self.ids.clear()
            self.decoded.clear()
        specials, ids = self.vocabulary.specials, self.vocabulary.ids
        new = {piece: as_symbols(piece) for piece in pieces - self.ids.keys() - specials.keys()}
        encoded = self.encoder.encode(new.values())
        for piece, symbols in new.items():
            found = [ids[token] for token in encoded[symbols]]
            self.ids[piece] = " ".join(map(str, found))
            self.decoded[piece] = self.decode(found)
        for special, token_id in specials.items():
            self.ids[special], self.decoded[special] = str(token_id), special

    def encode(self, texts: list[str]) -> list[tuple[int, str, str]]:
        """Per text: number of tokens, the IDs joined by single spaces, and the IDs decoded."""
        split = list(map(self.split, texts))
        self.learn(set().union(*split))
        results = []
        for pieces in split:
            ids = " ".join(map(self.ids.__getitem__, pieces))
            results.append((ids.count(" ") + bool(ids), ids, " ".join(map(self.decoded.__getitem__, pieces))))
        return results


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """The codec of a vocabulary file, made once per Python process."""
    return Codec(path)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def encode_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None, digests: bool = False
) -> DataFrame:
    """Encode every whole text and decode it again: ID, n_tokens, ids, decoded.

    `ids` holds the decimal IDs joined by spaces. With `digests`, ids_sha256
    and decoded_sha256 stand in place of the two long strings. Null and empty
    texts have no tokens and two empty strings; repeated rows each give a row;
    an empty table gives no rows; other columns are ignored.
    """
    path = tokenizer or tokenizer_path("word_bpe_49k.json")

    def start() -> TextFunction:
        encode = codec(path).encode

        def function(texts: list[str]):
            counts, ids, decoded = zip(*encode(texts)) if texts else ((), (), ())
            return (counts, *(map(_sha256, column) for column in (ids, decoded))) if digests else (counts, ids, decoded)

        return lambda texts: list(map(list, function(texts)))

    suffix = "_sha256" if digests else ""
    fields = [StructField("n_tokens", LongType()), *(StructField(c + suffix, StringType()) for c in ("ids", "decoded"))]
    return map_texts(docs, id_col, text_col, StructType(fields), start)
