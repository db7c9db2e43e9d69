"""Blocks of whole lines in zipped text members, and reading them from restart points."""

from __future__ import annotations

import hashlib
import random
import zipfile

import pytest

from archivescan.operators.text_blocks import index_text_blocks, line_blocks, read_text_blocks, with_block_digests
from tests.conftest import MTIME, make_zip


def expected_blocks(text: bytes, window: int):
    """``(block, first line, lines, start, bytes)`` by going through all lines."""
    blocks, start = {}, 0
    for number, line in enumerate(text.split(b"\n"), 1):
        line = text[start:start + len(line) + 1]
        if line:
            first, lines, begin, size = blocks.get(start // window, (number, 0, start, 0))
            blocks[start // window] = (first, lines + 1, begin, size + len(line))
        start += len(line)
    return [(block, *values) for block, values in blocks.items()]


def test_blocks_of_any_text_and_pieces():
    draw = random.Random(5)
    for _ in range(500):
        text = bytes(draw.choice(b"ab\n") for _ in range(draw.randrange(40)))
        window, step = draw.randrange(1, 12), draw.randrange(1, 9)
        pieces = [(None, text[at:at + step]) for at in range(0, len(text), step)]
        assert [block[1:] for block in line_blocks(pieces, window)] == expected_blocks(text, window)


@pytest.mark.parametrize("compression", [zipfile.ZIP_DEFLATED, zipfile.ZIP_STORED, zipfile.ZIP_BZIP2])
def test_members_are_read_by_blocks(spark, tmp_path, compression):
    draw = random.Random(6)
    log = b"".join(b"%d value %d\r\n" % (number, draw.randrange(10**12)) for number in range(120_000))
    members = {"log.txt": log + b"\xff" * 700_000 + b"\nend", "empty.txt": b"", "short.txt": b"\n\n"}
    damaged = bytearray(make_zip([("bad.txt", b"some text that will not match its checksum")], zipfile.ZIP_STORED))
    damaged[40] ^= 1
    files = {"good.zip": make_zip(members.items(), compression), "damaged.zip": damaged, "none.zip": b"not an archive"}
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    listing = spark.createDataFrame([(str(tmp_path / name), MTIME) for name in files], "path string, modification_time timestamp")
    index = index_text_blocks(listing, window=100_000)

    wanted = {(name, *block, hashlib.sha1(text[block[3]:block[3] + block[4]]).hexdigest())
              for name, text in members.items() for block in expected_blocks(text, 100_000)}
    columns = ("member", "block", "first_line", "lines", "start", "bytes", "sha1")
    assert {tuple(row) for row in with_block_digests(index).select(*columns).collect()} == wanted

    last = max(block for name, block, *_ in wanted if name == "log.txt")
    pieces = read_text_blocks(index.filter(f"member = 'log.txt' and block = {last}")).orderBy("piece").collect()
    assert b"".join(bytes(piece.content) for piece in pieces) == b"end"
    if compression == zipfile.ZIP_DEFLATED:
        # Reading a block starts near it, not at the start of its member.
        far = index.filter("member = 'log.txt' and start - restart_offset > 300000 and block < 20").count()
        assert far == 0
