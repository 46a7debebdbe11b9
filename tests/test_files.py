"""Files on local disks and shared stores."""

import io
import json

import pytest
from tessera.streaming.fragments import _Cursor


def peak_buffer(n_elements):
    """The longest text that the splitter holds while it reads ``n_elements`` equal elements."""
    element = json.dumps({"note": "x" * 3000})
    reader = io.StringIO('{"in_network": [' + ", ".join([element] * n_elements) + "]}")
    cursor, decoder, peak = _Cursor(reader, 4096), json.JSONDecoder(), 0
    for _ in range(2):
        cursor.peek()
        cursor.pos += 1
        if cursor.buf[cursor.pos - 1] == "{":
            _, _, cursor.pos = cursor.value(decoder)
    cursor.expect("[")
    for _ in range(n_elements):
        _, _, cursor.pos = cursor.value(decoder)
        peak = max(peak, len(cursor.buf))
        cursor.peek()
        cursor.pos += 1
    return peak


def test_splitter_buffer_does_not_grow_with_the_document():
    assert peak_buffer(20_000) <= peak_buffer(100) + 3100 < 20_000
