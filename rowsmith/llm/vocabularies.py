"""Where the vocabulary files of public tokenizers lie."""

from __future__ import annotations

import os


def vocabulary_path(name: str) -> str:
    """``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
