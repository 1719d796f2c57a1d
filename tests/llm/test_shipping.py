"""Tests that serialized models run on executors without logfold installed."""

import pickle
import subprocess
import sys
from functools import partial

import numpy as np

from logfold.llm.maxent import MaxEntModel, Tokens
from logfold.llm.shipping import _CloudpickleWrapper
from logfold.llm.tokenizer import Vocabulary
from logfold.llm.word_tree import WordTree

_EXECUTOR_SCRIPT = """
import pickle, sys
import pyarrow as pa
sys.modules["logfold"] = None
print(pickle.load(sys.stdin.buffer).load().encode(pa.array(["Hello world"])).ids.tolist())
"""
_CALLER_SCRIPT = """
import pickle, sys
sys.modules["logfold"] = None
print(pickle.load(sys.stdin.buffer)().item())
"""


def test_broadcast_model_is_pickled_by_value():
    payload = pickle.dumps(_CloudpickleWrapper(Vocabulary.read("byte_bpe_50k.json")))
    assert (
        subprocess.check_output(
            [sys.executable, "-c", _EXECUTOR_SCRIPT], input=payload
        ).strip()
        == b"[15496, 995]"
    )


def test_language_model_scores_without_logfold_installed():
    model = MaxEntModel.untrained(WordTree([1024], [1]), table_bits=4).working_copy()
    single_token = Tokens(np.zeros(4, np.uint64), np.array([3]), np.array([0]))
    payload = pickle.dumps(_CloudpickleWrapper(partial(model.log10_lift, single_token)))
    assert (
        abs(
            float(
                subprocess.check_output(
                    [sys.executable, "-c", _CALLER_SCRIPT], input=payload
                )
            )
        )
        < 1e-5
    )
