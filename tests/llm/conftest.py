"""Tokenizer fixtures and a guard for operators that must not run Python tasks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pytest
import tokenizers
from pyspark.sql import SparkSession

from tillmart.llm.tokenizer import Tokenizer


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    """Load the default byte-level BPE tokenizer."""
    return Tokenizer.load()


@pytest.fixture(scope="session")
def plain_ids(tokenizer: Tokenizer) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that calls ``tokenizers`` directly and appends the EOS token."""
    hf_tokenizer = tokenizers.Tokenizer.from_str(tokenizer.definition)
    return lambda text: [
        *hf_tokenizer.encode(text or "", add_special_tokens=False).ids,
        0,
    ]


@pytest.fixture
def without_python(spark: SparkSession) -> Iterator[None]:
    """Assert that every query in the test runs entirely in the JVM."""
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    status_store = spark._jsparkSession.sharedState().statusStore()
    spark.range(1).collect()
    listener_bus.waitUntilEmpty()
    baseline_id = status_store.executionsList().last().executionId()
    yield
    listener_bus.waitUntilEmpty()
    for execution_id in range(
        baseline_id + 1, status_store.executionsList().last().executionId() + 1
    ):
        plan = status_store.execution(execution_id).get().physicalPlanDescription()
        assert not re.search("EvalPython|InPandas|InArrow|ExistingRDD", plan)
