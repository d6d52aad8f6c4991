"""Synthetic test documents and reference implementations of the operators."""

import os
import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from fractions import Fraction
from functools import cache
from itertools import combinations, groupby
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tunegrove.llm.bpe import DEFAULT_TOKENIZER, load_vocabulary

# Names the operators use for their internal and output columns.
CONFLICTING_COLUMNS = """row_key row_id address slot found shard_id n_bytes spans remainder prediction score
    rejected lang_pred kept lines n_lines keep_id group_size identity n_shingles component_id
    length piece ids rank value""".split()
SYLLABLES = (
    "ka",
    "ri",
    "to",
    "men",
    "sul",
    "vo",
    "pré",
    "dan",
    "gü",
    "les",
    "or",
    "ib",
)

needs_tokenizer = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ,
    reason="TOKENIZER_DIR does not name the tokenizer files",
)


def generate_text(seed, n_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, word_syllables))


def replace_random_words(text: str, seed, n_replacements: int) -> str:
    """Return ``text`` with ``n_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_replacements):
        words[i] = generate_text(rng.random(), 1) + "x"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text)`` rows with nulls, every kind of duplicate and one very long text."""
    base_text = generate_text(1, 150)
    passage = generate_text(2, 60)
    long_text = generate_text(3, 40_000)
    return [
        (1, base_text),
        (1, base_text),
        (2, base_text.replace("ka", "KA")),
        (3, base_text.replace("é", "É")),
        (4, replace_random_words(base_text, 4, 1)),
        (None, base_text),
        (None, generate_text(5, 40)),
        (None, None),
        (5, None),
        (6, ""),
        (7, " \t\r\n\n"),
        (8, "Two words"),
        (9, "two\n\nWORDS "),
        (9, "another text under the same id"),
        (10, f"{generate_text(6, 50)}\n{passage}\n{generate_text(7, 50)}"),
        (11, f"{passage}\n\n{generate_text(8, 70)}\n{passage[:-1]}!"),
        (12, "a" * 3_000),
        (13, "ab " * 400),
        (14, "1234 5678 -- 90"),
        (15, "nul\0l 日本語のテキスト 🙂 it's <|endoftext|>    end  "),
        (-16, f"{long_text}\n{passage}"),
        (2**62, generate_text(9, 30)),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], add_conflicting_columns: bool = True
) -> DataFrame:
    """Create a partitioned DataFrame from ``(doc_id, text[, lang])`` rows, with optional extra columns."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {
        name: lit("mine") for name in CONFLICTING_COLUMNS if add_conflicting_columns
    }
    return spark.createDataFrame(table).coalesce(3).withColumns(extra_columns)


def assert_only_adds_columns(
    result_df: DataFrame, input_df: DataFrame, *added_columns: str
) -> None:
    """Assert that the result has exactly the input columns and ``added_columns``, each once."""
    assert sorted(result_df.columns) == sorted({*input_df.columns, *added_columns})
    assert {
        dict(result_df.dtypes)[name]
        for name in set(CONFLICTING_COLUMNS) - set(added_columns)
    } == {"string"}


def read_stored_rows(sf_dir: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        f"{sf_dir}/documents.parquet", columns=["doc_id", "text", *columns]
    )
    return list(zip(*table.to_pydict().values()))


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


get_cached_vocabulary = cache(load_vocabulary)


def reference_token_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def reference_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


def reference_shingles(text: str | None, width: int) -> frozenset:
    words = reference_words(text)
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def reference_similar_pairs(
    sets: Sequence[frozenset], threshold: str
) -> list[tuple[int, int]]:
    return [
        (left, right)
        for left, right in combinations(range(len(sets)), 2)
        if (overlap := len(sets[left] & sets[right]))
        and Fraction(overlap, len(sets[left]) + len(sets[right]) - overlap)
        >= Fraction(threshold)
    ]


def reference_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    components = [{node} for node in range(n_nodes)]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return components


def reference_repeated_spans(
    texts: Sequence[str | None], window_size: int
) -> list[list[tuple[int, int]]]:
    """Return each text's byte spans covered by ``window_size``-byte windows that occur more than once."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [text[i : i + window_size] for i in range(len(text) - window_size + 1)]
        for text in encoded
    ]
    counts = Counter(window for text_windows in windows for window in text_windows)
    spans = []
    for text, text_windows in zip(encoded, windows):
        covered = [False] * len(text)
        for i, window in enumerate(text_windows):
            if counts[window] > 1:
                covered[i : i + window_size] = [True] * window_size
        runs = [
            list(run)
            for is_covered, run in groupby(range(len(text)), covered.__getitem__)
            if is_covered
        ]
        spans.append([(run[0], run[-1] + 1) for run in runs])
    return spans


def get_parts_outside_spans(
    text: str | None, spans: Sequence[tuple[int, int]]
) -> list[bytes]:
    data = (text or "").encode()
    boundaries = [0, *(offset for span in spans for offset in span), len(data)]
    return [data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]
