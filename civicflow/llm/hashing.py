"""Stable hashes of tokens."""

from __future__ import annotations

import zlib


class TokenHashes(dict):
    """CRC-32 of each token, remembered until ``limit`` tokens are held."""

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, token: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[token] = zlib.crc32(token.encode("utf-8"))
        return value
