"""What Python workers keep between tasks."""

from __future__ import annotations

import gc
import weakref

import pyarrow as pa

from bidflow.llm.lines import _sign
from bidflow.llm.packing import tokenizer_path, word_tokenizer
from bidflow.llm.pieces import encoder, model_path
from bidflow.llm.repeats import _Chapter
from bidflow.llm.substrings import RULE


def test_one_tokenizer_is_kept_and_only_for_its_own_step():
    texts = pa.table({"id": pa.array([1]), "text": ["a line"]})
    first = weakref.ref(encoder(model_path()))
    assert encoder(model_path()) is first()
    second = weakref.ref(word_tokenizer(tokenizer_path()))
    gc.collect()
    assert first() is None and word_tokenizer(tokenizer_path()) is second()
    _Chapter(RULE, texts)
    gc.collect()
    assert second() is None
    third = weakref.ref(encoder(model_path()))
    list(_sign(iter(texts.to_batches())))
    gc.collect()
    assert third() is None
