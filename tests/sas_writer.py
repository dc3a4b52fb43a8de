"""Minimal SAS7BDAT writer for tests, since no installed package can write the format."""

import math
import struct
from dataclasses import dataclass

from pandas.io.sas.sas_constants import magic, rle_compression

HEADER_BYTES = 1024
PAGE_BYTES = 8192

_META_PAGE, _DATA_PAGE, _MIXED_PAGE = 0, 256, 512
_ENCODINGS = {"utf-8": 20, "latin1": 29}


@dataclass(frozen=True)
class Architecture:
    """The word size and byte order that a file is written with."""

    bits: int = 32
    order: str = "little"

    @property
    def word(self) -> int:
        return self.bits // 8

    def pack(self, fmt: str, *values) -> bytes:
        """Pack values like ``struct.pack``, with format codes ``w`` and ``W`` for signed and unsigned words."""
        word_codes = str.maketrans("wW", "iI" if self.bits == 32 else "qQ")
        return struct.pack(
            ("<" if self.order == "little" else ">") + fmt.translate(word_codes),
            *values
        )


def build_sas_file(
    columns: dict[str, list],
    layout: str = "plain",
    encoding: str = "utf-8",
    machine: Architecture = Architecture(),
) -> bytes:
    """Serialize columns to SAS7BDAT bytes. A column is stored as text if any of its values is a string.

    Depending on ``layout``, records are stored on separate data pages (``plain``), start on the column metadata page
    (``mixed``), or are run-length encoded (``compressed``).
    """
    is_text = [
        any(isinstance(value, str) for value in values) for values in columns.values()
    ]
    cells = [
        (
            _encode_text_cells(values, encoding)
            if text
            else [machine.pack("d", math.nan if n is None else n) for n in values]
        )
        for values, text in zip(columns.values(), is_text)
    ]
    widths = [len(column[0]) if column else 8 for column in cells]
    records = [b"".join(row) for row in zip(*cells)]
    first_page_rows = min(len(records), 3) if layout == "mixed" else 0

    row_size_fields = {
        0: 0xF7F7F7F7,
        5: sum(widths),
        6: len(records),
        9: len(columns),
        15: first_page_rows,
    }
    subheaders = [
        machine.pack("120W", *(row_size_fields.get(index, 0) for index in range(120))),
        *_build_column_subheaders(
            machine, list(columns), is_text, widths, layout == "compressed"
        ),
    ]
    pages = [
        _build_page(
            machine,
            _MIXED_PAGE if first_page_rows else _META_PAGE,
            subheaders,
            records[:first_page_rows],
        )
    ]
    rows_per_page = (PAGE_BYTES - 40) // (sum(widths) + 24)
    for start in range(first_page_rows, len(records), rows_per_page):
        chunk = records[start : start + rows_per_page]
        if layout == "compressed":
            pages.append(
                _build_page(
                    machine,
                    _META_PAGE,
                    [_run_length_encode(record) for record in chunk],
                    [],
                    flags=(4, 1),
                )
            )
        else:
            pages.append(_build_page(machine, _DATA_PAGE, [], chunk))
    return _build_header(machine, encoding, len(pages)) + b"".join(pages)


def build_sas_file_from_rows(rows: list[dict], **options) -> bytes:
    """Serialize rows with :func:`build_sas_file`. All rows must have the same keys."""
    return build_sas_file(
        {name: [row[name] for row in rows] for name in rows[0]}, **options
    )


def _build_header(machine: Architecture, encoding: str, page_count: int) -> bytes:
    header = bytearray(magic.ljust(192 + machine.word, b"\0"))
    header[32] = header[35] = ord("3" if machine.bits == 64 else '"')
    header[37], header[70] = machine.order == "little", _ENCODINGS[encoding]
    return bytes(
        header + machine.pack("IIW", HEADER_BYTES, PAGE_BYTES, page_count)
    ).ljust(HEADER_BYTES, b"\0")


def _encode_text_cells(values: list, encoding: str) -> list[bytes]:
    encoded = [(value or "").encode(encoding) for value in values]
    width = max(map(len, encoded)) + 8
    return [value.ljust(width) for value in encoded]


def _build_column_subheaders(
    machine: Architecture, names: list, is_text: list, widths: list, compressed: bool
) -> list[bytes]:
    text = (bytes(12) + (rle_compression if compressed else b"")).ljust(48, b"\0")
    pointers = attributes = b""
    for index, name in enumerate(names):
        pointers += machine.pack("4H", 0, len(text), len(name), 0)
        attributes += machine.pack(
            "WI2xBx", sum(widths[:index]), widths[index], 2 if is_text[index] else 1
        )
        text += name.encode()
    return [
        machine.pack("3W", 0xF6F6F6F6, len(names), 0),
        machine.pack("wH", -3, len(text)) + text[2:],
        machine.pack("w8x", -1) + pointers + bytes(4 + machine.word),
        machine.pack("w8x", -4) + attributes + bytes(4 + machine.word),
        *[machine.pack("w56x", -1026)] * len(names),
    ]


def _build_page(
    machine: Architecture,
    page_type: int,
    subheaders: list[bytes],
    records: list[bytes],
    flags=(0, 0),
) -> bytes:
    """Build a page with pointers and records at the start and subheaders written backwards from the end."""
    head = bytes(4 * machine.word) + machine.pack(
        "3H2x", page_type, len(subheaders) + len(records), len(subheaders)
    )
    tail = b""
    for subheader in subheaders:
        tail = subheader + tail
        head += machine.pack(
            "WWBB", PAGE_BYTES - len(tail), len(subheader), *flags
        ) + bytes(machine.word - 2)
    head += bytes(len(head) % 8) + b"".join(records)
    return head + bytes(PAGE_BYTES - len(head) - len(tail)) + tail


def _run_length_encode(record: bytes) -> bytes:
    """Encode each sequence of eight spaces as a run, and everything else as literals."""
    segments = []
    for literal in record.split(b" " * 8):
        chunks = (literal[start : start + 16] for start in range(0, len(literal), 16))
        segments.append(
            b"".join(bytes([0x80 + len(chunk) - 1]) + chunk for chunk in chunks)
        )
    return bytes([0xE0 + 8 - 2]).join(segments)
