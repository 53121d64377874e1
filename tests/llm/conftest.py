import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from idlewatt.llm.recipe import TOKEN_COUNT_VOCABULARY, ENCODING_VOCABULARY
from idlewatt.llm.vocabulary import load_vocabulary


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session", params=[ENCODING_VOCABULARY, TOKEN_COUNT_VOCABULARY])
def vocabulary_file(request, tokenizer_dir) -> str:
    return str(tokenizer_dir / request.param)


@pytest.fixture(scope="session")
def vocabulary(vocabulary_file):
    return load_vocabulary(vocabulary_file)


@pytest.fixture(scope="session")
def library_ids(vocabulary_file):
    """Return a reference encoder that maps text to token IDs using the tokenizers library."""
    tokenizer = Tokenizer.from_file(vocabulary_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
