"""Token ids of whole texts, encoding each distinct piece of text once per worker.

A tokenizer that splits text at white space encodes the pieces between single
spaces independently of each other. Corpora repeat most of these pieces, so the
library encodes a piece only when it is new, and a text's ids are the joined
ids of its pieces.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Sequence
from unicodedata import normalize

from flowsentry.llm.textmap import per_worker

#: Pieces and words remembered per worker, some 250 bytes each.
REMEMBERED, REMEMBERED_WORDS = 600_000, 250_000
#: Words of the byte-level scheme: contractions, letters, numbers, signs, white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: A space before white space is no border between pieces. Neither are the four separators
#: that only some libraries call white space.
_UNEVEN = re.compile(r" (?=\s)|[\x1c-\x1f]")
_BORDER = re.compile(r" (?=[^\s\x1c-\x1f])")


def split_pieces(text: str) -> list[str]:
    """Pieces that are tokenized independently of each other; all but the first begin with their space."""
    first, *rest = _BORDER.split(text) if _UNEVEN.search(text) else text.split(" ")
    return [first, *(" " + p for p in rest)]


class Pieces(dict):
    """Ids of text pieces as little-endian 32-bit bytes, encoded when first asked for."""

    def __init__(self, encode: Callable[[str], bytes], whole: Callable[[str], bytes], specials: Sequence[str], limit: int = REMEMBERED) -> None:
        super().__init__()
        self.encode, self.whole, self.specials, self.limit = encode, whole, specials, limit

    def __missing__(self, piece: str) -> bytes:
        if not piece or piece[0].isspace():
            raise KeyError(piece)  # the space before it is no border
        if len(self) >= self.limit:
            self.clear()
        ids = self.encode(" " + piece)
        if len(piece) < 64:
            self[piece] = ids
        return ids

    def ids(self, text: str) -> bytes:
        """The ids of a whole text."""
        if any(s in text for s in self.specials):  # a special token also ends the white space before it
            return self.whole(text)
        try:  # nearly all spaces are borders, and looking for others first takes as long as the cut
            return self.joined(text.split(" "))
        except KeyError:
            return self.joined(_BORDER.split(text))

    def joined(self, pieces: Sequence[str]) -> bytes:
        """The ids of pieces in a row; only the first may begin with white space."""
        first, *rest = pieces
        return b"".join((self.encode(first), *map(self.__getitem__, rest)))


def white_space(pattern: str) -> str:
    """A tokenizer's pattern for the regex module, which knows more characters as \\s than tokenizers do."""
    return pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else the next from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(rest)) for b in range(256)]


class WordIds(dict):
    """Ids of single words, from the merge model of a byte-level tokenizer."""

    def __init__(self, tokenizer, steps: dict) -> None:
        import regex

        super().__init__()
        cut = [s["pattern"]["Regex"] for s in steps["words"] if s["type"] == "Split"] or [WORDS]
        self.words, self.model = regex.compile(white_space(cut[0])), tokenizer.model
        self.letters = dict(enumerate(byte_letters()))
        self.composed, self.lower = (any(s["type"] == t for s in steps["text"]) for t in ("NFC", "Lowercase"))

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        letters = word.encode().decode("latin-1").translate(self.letters)
        ids = self[word] = array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()
        return ids

    def encode(self, piece: str) -> bytes:
        piece = normalize("NFC", piece) if self.composed else piece
        return b"".join([self[w] for w in self.words.findall(piece.lower() if self.lower else piece)])


def load_pieces(path: str) -> Pieces:
    """The pieces of a tokenizer file, shared by all tasks of this worker.

    Whole texts that need it go through the library's full encoder. Pieces of
    the usual byte-level tokenizers are cut into words here, and the library's
    merge model encodes each distinct word, which takes half the time.
    """

    def make() -> Pieces:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        listed = lambda step, inner: [] if step is None else step.get(inner, [step])
        steps = {"text": listed(file["normalizer"], "normalizers"), "words": listed(file["pre_tokenizer"], "pretokenizers")}
        whole = lambda text: array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        usual = {s["type"] for s in steps["text"]} <= {"NFC", "Replace", "Lowercase"} and {s["type"] for s in steps["words"]} <= {"Split", "ByteLevel"}
        words = WordIds(tokenizer, steps) if usual and file["model"]["type"] == "BPE" else None
        # the Greek capital sigma has two small forms, and only one of them in the library
        one = whole if words is None else lambda text: whole(text) if "\u03a3" in text else words.encode(text)
        return Pieces(one, whole, [t.content for t in tokenizer.get_added_tokens_decoder().values()])

    return per_worker(f"pieces:{path}", make)
