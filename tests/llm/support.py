"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Zwei  WÖRTER\n",
    "nul\0byte \0",
    "😀 𝒳 日本語 x y İ",
    "z" * 300,
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "count row part before size spans start end rank rule rules secrets overlap label fold node".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate random words from a few syllables, so that short sequences repeat by chance and long ones do not."""
    syllables = "an ber co dé en fi go hu in ka lo mü na or pe".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def generate_overlapping_texts(seed: int, count: int = 60) -> dict[int, str | None]:
    """Generate texts with random ids: exact and near duplicates, overlapping passages, repetition and edge cases."""
    rng = random.Random(seed)
    line = generate_text(rng, 14)
    passage = generate_text(rng, 60)
    texts = [*EDGE_CASE_TEXTS, "ab " * 90, f"{passage} x {passage}"]
    while len(texts) < count:
        base_words = split_words(rng.choice(texts))
        pos = rng.randint(0, len(base_words))
        candidates = [
            generate_text(rng, rng.randint(1, 150)),
            rng.choice(texts),
            "\n".join([*base_words[:pos], "edit", *base_words[pos + 1 :]]),
            " ".join(
                [
                    generate_text(rng, 20),
                    *base_words[pos : pos + rng.randint(30, 45)],
                    generate_text(rng, 20),
                ]
            ),
            " ".join(
                [
                    generate_text(rng, 25),
                    rng.choice([line, passage]),
                    generate_text(rng, 25),
                ]
            ),
        ]
        texts.append(rng.choice(candidates))
    return dict(zip(rng.sample(range(-1000, 1 << 40, 997), len(texts)), texts))


def documents(
    texts: Mapping[int, str | None] | Iterable[tuple], **extra_columns
) -> DataFrame:
    """Create a three-partition DataFrame of ``doc_id`` and ``text``, plus constant ``extra_columns``."""
    pairs = list(texts.items() if isinstance(texts, Mapping) else texts)
    table = _to_arrow_table(
        "documents", [dict(doc_id=doc_id, text=text) for doc_id, text in pairs]
    ).select(["doc_id", "text"])
    for name, value in extra_columns.items():
        table = table.append_column(name, pa.repeat(value, len(pairs)))
    return SparkSession.active().createDataFrame(table).repartition(3)


def make_dirty_documents(texts: Mapping[int, str | None]) -> DataFrame:
    """Create documents with duplicate rows, null-text copies, a null-id row and conflicting column names."""
    pairs = [
        *texts.items(),
        *texts.items(),
        *((doc_id, None) for doc_id in texts if texts[doc_id]),
        (None, "no id"),
    ]
    return documents(
        pairs, **dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "dotted.name"], "theirs")
    )


def write_corpus(
    folder: Path, texts: Mapping[int, str | None] = {}, **tables: Iterable[Mapping]
) -> str:
    """Write the corpus tables to ``folder`` and return its path. Unspecified tables are written empty."""
    tables = {
        "documents": [
            dict(doc_id=doc_id, text=text, n_chars=len(text or ""))
            for doc_id, text in texts.items()
        ],
        **tables,
    }
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_texts(data_dir: str) -> dict[int, str | None]:
    return {row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents")}


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect ``columns`` keyed by ``doc_id``, which must be unique. A single column is not wrapped in a tuple."""
    rows = df.toArrow().to_pylist()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {
        row["doc_id"]: (
            tuple(map(row.get, columns)) if len(columns) > 1 else row[columns[0]]
        )
        for row in rows
    }


def flags_to_spans(flags: list[bool]) -> list[dict]:
    """Convert each maximal run of true flags to a span in the operators' output format."""
    mask = "".join("x" if flag else "." for flag in flags)
    return [
        dict(start=match.start(), end=match.end()) for match in re.finditer("x+", mask)
    ]


def _to_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), SCHEMAS[table_name])
