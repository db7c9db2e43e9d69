"""Character profiles against counts of one text at a time, in any order and split."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa

from archivescan.llm import text_profiles as profiles

TEXTS = ["ab", None, "", "a", "zebra zebra", "ü漢字", "ab", "long text " * 900, "\n"]


def test_profiles_do_not_depend_on_their_neighbours(monkeypatch):
    alone = np.vstack([profiles.text_profiles(pa.array([text], pa.string())) for text in TEXTS])
    for size in (1 << 20, 7, 1):
        monkeypatch.setattr(profiles, "PIECE_BYTES", size)
        assert np.array_equal(profiles.text_profiles(pa.array(TEXTS)), alone)
        assert np.array_equal(profiles.text_profiles(pa.array(TEXTS[::-1])), alone[::-1])
        assert np.array_equal(profiles.text_profiles(pa.array(TEXTS)[3:8]), alone[3:8])
    for text, profile in zip(TEXTS, alone):
        data = (text or "").encode()
        pairs = Counter((a * 257 + b) * 2654435761 % 2**32 >> 24 for a, b in zip(data, data[1:]))
        expected = np.array([pairs[k] for k in range(profiles.PAIR_BINS)]) / max(1, len(data) - 1)
        assert np.allclose(profile[:profiles.PAIR_BINS] ** 2, expected)
