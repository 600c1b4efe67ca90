"""Locate and read tokenizer files. They only need to exist on the machine that submits the job."""

from __future__ import annotations

import os
from pathlib import Path

BYTE_BPE = "byte_bpe_50k.json"
SENTENCEPIECE = "piece_bpe_32k.model"


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read the file at ``path``, which defaults to ``default_name`` in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()
