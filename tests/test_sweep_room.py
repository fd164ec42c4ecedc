"""Test resource limits for concurrent training runs."""

import threading
import time
from dataclasses import replace
from unittest.mock import Mock

from msgsift.config import VECTORIZER_MODES, RunConfig
from msgsift.jobs import fitting
from msgsift.plans import inputs


def test_svd_concurrency_is_limited_to_two(spark, tables, monkeypatch):
    active_threads, concurrency_counts = set(), []

    def fake_slow_fit(*_, **__):
        active_threads.add(threading.get_ident())
        concurrency_counts.append(len(active_threads))
        time.sleep(1)
        active_threads.remove(threading.get_ident())
        return Mock()

    monkeypatch.setattr(fitting, "fit_inputs", fake_slow_fit)
    configs = [replace(RunConfig(), vectorizer_mode=mode) for mode in VECTORIZER_MODES]
    fitting.for_each_run(
        inputs.read_corpus_messages(spark, tables.path), ["msg_id"], configs, Mock()
    )
    assert len(concurrency_counts) == 3 and max(concurrency_counts) == 2
