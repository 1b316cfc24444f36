"""The word cache does not affect token IDs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from civicmill.llm import token_ids
from civicmill.llm.queries import PACKING_TOKENIZER
from civicmill.llm.vocabularies import resolve_tokenizer_path
from civicmill.runtime.session import using_defaults
from tests.llm.corpus import generate_synthetic_text, documents
from tests.rows import collect_as_dict


@pytest.mark.parametrize("remembered", [0, 30, 10_000])
def test_token_ids_are_independent_of_cache_size(
    spark, library_tokenizer, monkeypatch, remembered
):
    monkeypatch.setattr(token_ids, "REMEMBERED_WORDS", remembered)
    rng = random.Random(0)
    texts = ["", *(generate_synthetic_text(rng, "xa", 25) for _ in range(10)), None] * 2
    ids_col = token_ids.token_ids(
        spark, "text", resolve_tokenizer_path(PACKING_TOKENIZER)
    )
    with using_defaults(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        encoded = collect_as_dict(
            documents(spark, enumerate(texts)).coalesce(1).withColumn("ids", ids_col),
            "doc_id",
            "ids",
        )
    actual = [
        np.frombuffer(encoded[doc_id], token_ids.ID_TYPE).tolist()
        for doc_id in range(len(texts))
    ]
    assert actual == [
        library_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
