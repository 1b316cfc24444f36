from __future__ import annotations

import pytest
import tiktoken
from tokenizers import Tokenizer

from civicmill.llm.bpe import SPLIT_PATTERN
from civicmill.llm.queries import BPE_VOCABULARY, PACKING_TOKENIZER
from civicmill.llm.vocabularies import read_ranks, resolve_tokenizer_path


@pytest.fixture(scope="session")
def library_bpe() -> tiktoken.Encoding:
    ranks = read_ranks(resolve_tokenizer_path(BPE_VOCABULARY))
    return tiktoken.Encoding(
        "bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="session")
def library_tokenizer() -> Tokenizer:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    tokenizer.encode_special_tokens = True
    return tokenizer
