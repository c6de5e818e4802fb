"""Tokenizer files, read once on the driver and serialised to the workers with each task."""

import hashlib
import os
from dataclasses import dataclass, field
from pathlib import Path

from claimroles.errors import SettingError

TOKENIZER_DIR = "TOKENIZER_DIR"


@dataclass(frozen=True)
class TokenizerFile:
    """A ``tokenizers`` (.json) or ``sentencepiece`` (.model) file, compared by content digest."""

    library: str
    digest: str
    content: bytes = field(compare=False, repr=False)

    @classmethod
    def read(cls, path: str | Path) -> "TokenizerFile":
        """Read a tokenizer file, resolving a relative path against ``$TOKENIZER_DIR`` if set."""
        path = Path(os.environ.get(TOKENIZER_DIR, ""), path)
        library = {".json": "tokenizers", ".model": "sentencepiece"}.get(path.suffix)
        if library is None or not path.is_file():
            raise SettingError(f"there is no .json or .model tokenizer file at {path}")
        content = path.read_bytes()
        return cls(library, hashlib.sha256(content).hexdigest(), content)
