"""Test that results are unaffected by repartitioning and task retries."""

from collections.abc import Callable

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from rekindle.llm.decontamination import remove_contaminated_spans
from rekindle.llm.jobs import TOKENIZER
from rekindle.llm.packing import pack_pieces
from rekindle.llm.secret_scan import redact_secrets
from rekindle.llm.sharding import assign_shards, build_uniform_tree
from rekindle.llm.simhash import simhash_components
from rekindle.llm.substring_dedup import remove_repeated_substrings
from rekindle.llm.suffix_dedup import remove_later_copies
from rekindle.llm.tokens import tokenize_into_pieces, get_tokenizer_path
from tests.llm.support import documents, generate_overlapping_texts

# The credential is synthetic test data.
TEXTS = generate_overlapping_texts(seed=3) | {
    1: "password=madeup123",
    2: "this is the question",
}

OPERATORS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "packing": lambda docs: pack_pieces(
        tokenize_into_pieces(docs, get_tokenizer_path(TOKENIZER), 128), 128
    ),
    "substrings": remove_repeated_substrings,
    "suffixes": remove_later_copies,
    "simhash": simhash_components,
    "secrets": redact_secrets,
    "sharding": lambda docs: assign_shards(docs, build_uniform_tree(5)),
    "decontamination": lambda docs: remove_contaminated_spans(
        docs, documents({0: "The question"}, item_id=0)
    ),
}


def inject_task_failure(docs: DataFrame) -> DataFrame:
    """Repartition the rows and fail partition 0's first attempt after it yields half a batch."""

    def fail_first_attempt(batches):
        context = TaskContext.get()
        for batch in batches:
            yield batch[: len(batch) // 2]
            if context.partitionId() == 0 and context.attemptNumber() == 0:
                raise OSError("the executor is gone")
            yield batch[len(batch) // 2 :]

    return docs.repartition(2).mapInArrow(fail_first_attempt, docs.schema)


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retry_does_not_change_results(name):
    expected, actual = (
        OPERATORS[name](docs).toArrow()
        for docs in (documents(TEXTS), inject_task_failure(documents(TEXTS)))
    )
    assert len(expected) >= len(TEXTS)
    assert sorted(map(repr, actual.to_pylist())) == sorted(
        map(repr, expected.to_pylist())
    )
