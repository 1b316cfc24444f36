"""Load vocabulary files for public tokenizers. Files are read on the submitting machine and then broadcast."""

from __future__ import annotations

import base64
import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_FILE_BYTES = 64 * 1024**2


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a file in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], filename))


def read_vocabulary(path: str) -> str:
    """Read a vocabulary file as text, raising ValueError if it is too large to broadcast."""
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(
            f"{path} is larger than {MAX_FILE_BYTES} bytes, too large for a vocabulary."
        )
    return Path(path).read_text(encoding="utf-8")


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a byte-level vocabulary with a base64 token and rank per line. All 256 single-byte tokens are required."""
    lines = (line.split() for line in read_vocabulary(path).splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks single bytes, so it can't spell every text.")
    return ranks
