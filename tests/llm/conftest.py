"""Fixtures for the corpus operator tests: an autouse broadcast check and a shared tokenizer."""

import os
import pickle

import pytest
from pyspark import SparkContext

from metercast.llm.bpe import load_tokenizer


@pytest.fixture(autouse=True)
def broadcasts_need_no_library(monkeypatch):
    """Assert that broadcast values can be unpickled without ``metercast``.

    Executors may not have the package installed, which a local session would never reveal.
    """
    original_broadcast = SparkContext.broadcast

    def checked_broadcast(sc: SparkContext, value: object):
        assert isinstance(value, bytes) or b"metercast" not in pickle.dumps(value)
        return original_broadcast(sc, value)

    monkeypatch.setattr(SparkContext, "broadcast", checked_broadcast)


@pytest.fixture(scope="session")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("Set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json")
    return load_tokenizer()
