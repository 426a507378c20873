"""Streaming decoding of byte-level tokens, where one character may span several tokens."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

REPLACEMENT = "\N{REPLACEMENT CHARACTER}"

_CONTINUATION = range(0x80, 0xC0)

# Well-formed UTF-8 per the Unicode standard: (lead bytes, continuation count, second byte range).
_SEQUENCES = (
    (range(0xC2, 0xE0), 1, _CONTINUATION),
    (range(0xE0, 0xE1), 2, range(0xA0, 0xC0)),
    (range(0xE1, 0xED), 2, _CONTINUATION),
    (range(0xED, 0xEE), 2, range(0x80, 0xA0)),
    (range(0xEE, 0xF0), 2, _CONTINUATION),
    (range(0xF0, 0xF1), 3, range(0x90, 0xC0)),
    (range(0xF1, 0xF4), 3, _CONTINUATION),
    (range(0xF4, 0xF5), 3, range(0x80, 0x90)),
)
_LEAD_BYTES = {
    byte: (n_continuation, second_range)
    for leads, n_continuation, second_range in _SEQUENCES
    for byte in leads
}


class IncrementalUtf8Decoder:
    """An incremental UTF-8 decoder. Each maximal ill-formed subpart becomes one `REPLACEMENT`."""

    def __init__(self) -> None:
        self._code = 0
        self._missing = 0
        self._expected = _CONTINUATION

    def read(self, data: bytes) -> str:
        """Decode `data`, buffering any incomplete trailing character until the next call."""
        text = ""
        for byte in data:
            if self._missing and byte in self._expected:
                self._code = self._code << 6 | byte & 0x3F
                self._missing, self._expected = self._missing - 1, _CONTINUATION
                text += "" if self._missing else chr(self._code)
            elif byte in _LEAD_BYTES:
                text += self.finish()
                self._missing, self._expected = _LEAD_BYTES[byte]
                self._code = byte & 0x3F >> self._missing
            else:
                text += self.finish() + (chr(byte) if byte < 0x80 else REPLACEMENT)
        return text

    def finish(self) -> str:
        """Flush the decoder, returning `REPLACEMENT` if an incomplete character was buffered."""
        was_incomplete, self._missing = self._missing, 0
        return REPLACEMENT if was_incomplete else ""


class TokenDecodeTable:
    """Maps each token id to its bytes and, if they form complete characters, its decoded text."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.data = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.data[rank] = token
        self.texts = np.array(
            [IncrementalUtf8Decoder().read(token) for token in self.data], object
        )
        self.is_known = np.array([bool(token) for token in self.data])
        self.is_partial = np.array(
            [
                text.encode() != token
                for text, token in zip(self.texts, self.data, strict=True)
            ]
        )


class TokenStreamDecoder:
    """Decodes one document's token ids in chunks of any size. Unknown ids are skipped."""

    def __init__(self, decode_table: TokenDecodeTable):
        self._spellings = decode_table
        self._machine = IncrementalUtf8Decoder()

    def read(self, ids: np.ndarray) -> str:
        """Decode `ids` and return the characters they complete.

        A token of complete characters leaves the decoder at a character boundary, so a complete
        token that follows it can use its precomputed text. All others are decoded byte by byte.
        """
        decode_table = self._spellings
        ids = ids[(ids >= 0) & (ids < len(decode_table.data))]
        ids = ids[decode_table.is_known[ids]]
        texts = decode_table.texts[ids].tolist()
        is_partial = decode_table.is_partial[ids]
        for index in np.flatnonzero(
            is_partial | np.append(True, is_partial)[:-1]
        ).tolist():
            texts[index] = self._machine.read(decode_table.data[ids[index]])
        return "".join(texts)

    def finish(self) -> str:
        return self._machine.finish()
