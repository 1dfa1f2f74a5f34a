"""Build a trigram inverted index and derive Boolean index queries from regular expressions (based on Cox, 2012).

The index stores case-folded byte trigrams. Queries may return false positives, but never false negatives.
"""

import operator
import re
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Larger sets of literal variants are not selective enough to be worth an index lookup.
_MAX_LITERAL_VARIANTS = 16
# Set operations, nested character classes, \v and comment mode have different semantics in Java and Python.
_JAVA_ONLY_SYNTAX = re.compile(r"&&|\[[^\]]*\[|\\v|\(\?[a-z]*x")


@dataclass(frozen=True)
class TrigramQuery:
    """Boolean query over ``parts``: AND if ``needs_all``, otherwise OR. Each part is a trigram or a subquery."""

    needs_all: bool
    parts: frozenset

    @property
    def trigrams(self) -> set[str]:
        return {
            gram
            for part in self.parts
            for gram in ([part] if isinstance(part, str) else part.trigrams)
        }

    def holds(self, text_trigrams: Column) -> Column:
        """Evaluate the query against an array column of each text's trigrams."""
        return self.evaluate(lambda gram: F.array_contains(text_trigrams, gram))

    def evaluate(self, has_trigram: Callable[[str], Column]) -> Column:
        """Evaluate the query, using the ``has_trigram`` predicate to test whether a text contains a trigram."""
        parts = sorted(self.parts, key=repr)
        conditions = [
            has_trigram(part) if isinstance(part, str) else part.evaluate(has_trigram)
            for part in parts
        ]
        return reduce(
            operator.and_ if self.needs_all else operator.or_,
            conditions,
            F.lit(self.needs_all),
        )


MATCH_ALL = TrigramQuery(True, frozenset())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every text matching ``pattern`` satisfies, or ``MATCH_ALL`` if no required trigram is known."""
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _to_query(_analyze_sequence(syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


def build_trigram_postings(
    texts: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Return distinct (``trigram``, ``doc_id``) postings, optionally restricted to the given ``trigrams``."""
    # Slicing binary takes constant time, whereas slicing a string scans characters from the start.
    lowercased = texts.select("doc_id", _lowercase_bytes().alias("bytes"))
    positions = lowercased.withColumn(
        "at",
        F.explode(F.sequence(F.lit(1), F.greatest(F.length("bytes") - 2, F.lit(1)))),
    )
    trigram = F.substring("bytes", F.col("at"), F.lit(3))
    if trigrams is not None:
        positions = positions.filter(
            F.hash(trigram).isin(
                [F.hash(F.lit(gram.encode())) for gram in sorted(trigrams)]
            )
        )
    postings = positions.select(
        trigram.cast("string").alias("trigram"), "doc_id"
    ).distinct()
    return postings.filter(
        F.octet_length("trigram") == 3
        if trigrams is None
        else F.col("trigram").isin(sorted(trigrams))
    )


def filter_candidate_texts(
    texts: DataFrame, queries: Iterable[TrigramQuery]
) -> DataFrame:
    """Return the texts whose trigrams satisfy any of the ``queries``, without a shuffle."""
    combined_query = TrigramQuery(False, frozenset(queries))

    def is_candidate(lowercased: Column) -> Column:
        return combined_query.evaluate(
            lambda gram: F.contains(lowercased, F.lit(gram.encode()))
        )

    # Wrap the text in a single-element array so it is lowercased once instead of once per trigram.
    return texts.filter(F.exists(F.array(_lowercase_bytes()), is_candidate))


def _lowercase_bytes() -> Column:
    return F.lower("text").cast("binary")


# The analysis represents a subpattern as the set of literals it matches if that set is small, otherwise as a query.


def _analyze_sequence(items: Iterable[tuple]) -> set[str] | TrigramQuery:
    conjuncts, literals = [], {""}
    for analysis in (_analyze_item(*item) for item in items):
        if isinstance(analysis, TrigramQuery):
            conjuncts, literals = [*conjuncts, _to_query(literals), analysis], {""}
        elif len(literals) * len(analysis) > _MAX_LITERAL_VARIANTS:
            conjuncts, literals = [*conjuncts, _to_query(literals)], analysis
        else:
            literals = {left + right for left in literals for right in analysis}
    return _all_of([*conjuncts, _to_query(literals)]) if conjuncts else literals


def _analyze_item(opcode, value) -> set[str] | TrigramQuery:
    if opcode is syntax.LITERAL and value < 128:
        return {chr(value).lower()}
    if opcode is syntax.IN and all(
        member_opcode is syntax.LITERAL for member_opcode, _ in value
    ):
        return _analyze_alternation([_analyze_item(*member) for member in value])
    if opcode is syntax.SUBPATTERN:
        return _analyze_sequence(value[-1])
    if opcode is syntax.BRANCH:
        return _analyze_alternation([_analyze_sequence(branch) for branch in value[1]])
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = value
        if (min_repeats, max_repeats) == (0, 1):
            return _analyze_alternation([{""}, _analyze_sequence(body)])
        required_prefix = _analyze_sequence([*body] * min(min_repeats, 3))
        return (
            required_prefix
            if min_repeats == max_repeats <= 3
            else _to_query(required_prefix)
        )
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    return MATCH_ALL


def _analyze_alternation(
    branches: list[set[str] | TrigramQuery],
) -> set[str] | TrigramQuery:
    if (
        all(isinstance(branch, set) for branch in branches)
        and sum(map(len, branches)) <= _MAX_LITERAL_VARIANTS
    ):
        return set().union(*branches)
    return _any_of([_to_query(branch) for branch in branches])


def _to_query(analysis: set[str] | TrigramQuery) -> TrigramQuery:
    if isinstance(analysis, TrigramQuery):
        return analysis
    return _any_of(
        [
            TrigramQuery(
                True, frozenset(literal[i : i + 3] for i in range(len(literal) - 2))
            )
            for literal in analysis
        ]
    )


def _all_of(queries: list[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True,
        frozenset(
            part
            for query in queries
            for part in (query.parts if query.needs_all else [query])
        ),
    )


def _any_of(queries: list[TrigramQuery]) -> TrigramQuery:
    """Combine queries with OR, factoring out the parts required by every alternative."""
    conjunct_sets = [_all_of([query]).parts for query in queries]
    common = frozenset.intersection(*conjunct_sets)
    if common in conjunct_sets:
        return TrigramQuery(True, common)
    return TrigramQuery(
        True,
        common
        | {
            TrigramQuery(
                False,
                frozenset(
                    TrigramQuery(True, parts - common) for parts in conjunct_sets
                ),
            )
        },
    )
