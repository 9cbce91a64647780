"""Token ids, counts, files and packing against the tokenizer library."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from flowsentry.llm.bpe import count_tokens
from flowsentry.llm.packing import best_fit, pack_documents
from flowsentry.llm.tokenfile import read_token_files, write_token_files
from flowsentry.llm.tokens import Pieces


def test_best_fit_takes_the_tightest_window():
    chosen, offsets = best_fit(np.array([7, 6, 4, 3, 3, 1]), 10)
    assert chosen.tolist() == [0, 1, 1, 0, 2, 2] and offsets.tolist() == [0, 0, 6, 7, 0, 3]


def test_a_space_before_white_space_is_found_while_cutting():
    pieces = Pieces(str.encode, str.encode, [])
    assert pieces.ids(" a b  c \nd ") == b" a b  c \nd "
    for piece in ("", "\nd", "\x1cd"):
        with pytest.raises(KeyError):
            pieces[piece]
