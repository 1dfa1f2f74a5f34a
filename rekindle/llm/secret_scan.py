"""Find and redact credentials in texts. All corpus processing uses native Spark expressions."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rekindle.llm.corpus import (
    get_unused_column_name,
    deduplicate_documents,
    get_deduplicated_texts,
)
from rekindle.llm.trigrams import (
    MATCH_ALL,
    TrigramQuery,
    filter_candidate_texts,
    build_trigram_postings,
    build_trigram_query,
)


@dataclass(frozen=True)
class Rule:
    """A secret detection rule, defined by a Java regular expression that must not match the empty string.

    The secret is the capture group ``group``, which must end where the match ends. Matches with a secret shorter than
    ``min_length`` are dropped, but still consume the matched text.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def query(self) -> TrigramQuery:
        return build_trigram_query(self.pattern)


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

BASE_RULES = (
    Rule("assign", _ASSIGNMENT_PATTERN, group=2, min_length=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Published formats of other common credentials.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{0,31}-----)?",
    ),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]+:([^\s/@]+)(?=@)", group=1),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, postings: DataFrame | None = None
) -> DataFrame:
    """Return one row per leftmost, non-overlapping match of each rule.

    Each row has ``doc_id``, the match's ``start`` and exclusive ``end`` in code points, the secret's ``byte_start``
    and ``byte_end``, its ``kind``, and ``rule``, an index into ``rules``. A rule runs only on documents whose postings
    satisfy its trigram query, or on all documents if it has no required trigrams. ``postings`` may be precomputed
    ``build_trigram_postings`` output for the same documents; otherwise the required postings are built here.

    Texts are scanned in full, and null or empty texts produce no matches. Rows with a null id are dropped, and
    duplicate ids keep the lexicographically greatest text. Other columns are ignored, and empty input returns no rows.
    """
    if not rules:
        raise ValueError("there must be at least one rule")
    texts_df = get_deduplicated_texts(docs)
    queries = [rule.query for rule in rules]
    indexed_queries = {
        rule_id: query for rule_id, query in enumerate(queries) if query != MATCH_ALL
    }
    candidate_dfs = []
    if unindexed_rule_ids := [
        rule_id for rule_id in range(len(rules)) if rule_id not in indexed_queries
    ]:
        candidate_dfs.append(texts_df.withColumn("rules", F.lit(unindexed_rule_ids)))
    if indexed_queries:
        # The join shuffles full texts, so filter out those that cannot match first.
        candidate_dfs.append(
            filter_candidate_texts(texts_df, indexed_queries.values()).join(
                _find_candidate_rules(texts_df, indexed_queries, postings), "doc_id"
            )
        )
    return _verify_candidates(reduce(DataFrame.unionByName, candidate_dfs), rules)


def add_secrets_column(
    docs: DataFrame, rules: Sequence[Rule] = RULES, output_col: str = "secrets"
) -> DataFrame:
    """Add each document's ``find_secrets`` matches as the array column ``output_col``, sorted by start, then rule."""
    secret = F.struct("start", "rule", "end", "kind", "byte_start", "byte_end")
    secrets_df = (
        find_secrets(docs, rules)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(secret)).alias(output_col))
    )
    joined_df = deduplicate_documents(docs.drop(output_col)).join(
        secrets_df, "doc_id", "left"
    )
    return joined_df.withColumn(output_col, F.coalesce(output_col, F.array()))


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Replace every secret with ``placeholder``, merging overlapping secrets into a single replacement.

    Null texts, texts without secrets and all other columns are unchanged.
    """
    secrets_name = get_unused_column_name(docs, "secrets")
    text, secrets = F.col("text"), F.col(secrets_name)

    def redact(source: Column) -> Column:
        # With starts and ends sorted separately, there is text to keep only where a start exceeds the previous end.
        def redact_segment(start: Column, index: Column) -> Column:
            previous_end = F.coalesce(F.get(source.ends, index - 1), F.lit(0))
            prefix = F.substring(
                source.bytes, previous_end + 1, start - previous_end
            ).cast("string")
            return F.when(
                (index == 0) | (start > previous_end),
                F.concat(prefix, F.lit(placeholder)),
            )

        suffix = F.substr(source.bytes, F.element_at(source.ends, -1) + 1).cast(
            "string"
        )
        return F.concat(
            F.array_join(F.transform(source.starts, redact_segment), ""), suffix
        )

    # Wrap these in a single-element array so they are evaluated once per text instead of once per secret.
    starts = F.sort_array(secrets.byte_start).alias("starts")
    ends = F.sort_array(secrets.byte_end).alias("ends")
    source_array = F.array(F.struct(text.cast("binary").alias("bytes"), starts, ends))
    redacted = F.when(
        F.size(secrets) > 0, F.transform(source_array, redact)[0]
    ).otherwise(text)
    columns = [f"`{column}`" for column in docs.columns]
    return (
        add_secrets_column(docs, rules, secrets_name)
        .withColumn("text", redacted)
        .select(*columns)
    )


def _find_candidate_rules(
    texts_df: DataFrame, queries: dict[int, TrigramQuery], postings: DataFrame | None
) -> DataFrame:
    """Return each document's candidate ``rules``. One aggregation handles all posting list intersections and unions."""
    query_trigrams = sorted(
        set().union(*(query.trigrams for query in queries.values()))
    )
    postings = (
        build_trigram_postings(texts_df, query_trigrams)
        if postings is None
        else postings.filter(F.col("trigram").isin(query_trigrams))
    )
    doc_trigrams_df = postings.groupBy("doc_id").agg(
        F.collect_set("trigram").alias("trigrams")
    )
    candidate_rules = F.array(
        *(
            F.when(query.holds(F.col("trigrams")), rule_id)
            for rule_id, query in queries.items()
        )
    )
    return doc_trigrams_df.select(
        "doc_id", F.array_compact(candidate_rules).alias("rules")
    ).filter(F.size("rules") > 0)


def _verify_candidates(candidates_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Run each document's candidate ``rules``, deriving offsets from a running total of gap and match lengths."""
    rule_matches = F.coalesce(
        *(
            F.when(F.col("rule") == rule_id, _extract_matches(rule))
            for rule_id, rule in enumerate(rules)
        )
    )
    doc_rules_df = candidates_df.select(
        "doc_id", "text", F.explode("rules").alias("rule")
    )
    matches_df = doc_rules_df.select(
        "doc_id", "rule", F.posexplode(rule_matches).alias("number", "match")
    )
    running_window = Window.partitionBy("doc_id", "rule").orderBy("number")
    match = F.col("match")
    end_offsets = {
        "end": F.sum(match.advance).over(running_window),
        "byte_end": F.sum(match.byte_advance).over(running_window),
    }
    return (
        matches_df.withColumns(
            {name: end.cast("int") for name, end in end_offsets.items()}
        )
        .filter(match.long_enough)
        .select(
            "doc_id",
            (F.col("end") - match.length).alias("start"),
            "end",
            (F.col("byte_end") - match.secret_bytes).alias("byte_start"),
            "byte_end",
            F.lit([rule.kind for rule in rules])[F.col("rule")].alias("kind"),
            "rule",
        )
    )


def _extract_matches(rule: Rule) -> Column:
    text, pattern = F.col("text"), F.lit(rule.pattern)
    segments = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, rule.group).alias("secret"),
    ).cast("array<struct<gap: string, whole: string, secret: string>>")

    def compute_lengths(segment: Column) -> Column:
        return F.struct(
            (F.length(segment.gap) + F.length(segment.whole)).alias("advance"),
            F.length(segment.whole).alias("length"),
            (F.octet_length(segment.gap) + F.octet_length(segment.whole)).alias(
                "byte_advance"
            ),
            F.octet_length(segment.secret).alias("secret_bytes"),
            (F.length(segment.secret) >= rule.min_length).alias("long_enough"),
        )

    return F.when(
        F.regexp_like(text, pattern),
        F.transform(F.filter(segments, lambda x: x.whole.isNotNull()), compute_lengths),
    )
