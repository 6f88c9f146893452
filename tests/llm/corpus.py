"""Small test corpora and reference helpers that call the tokenizer directly."""

import random
import struct
import zlib
from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from sightline.llm.queries import TRAINING_VOCABULARY
from sightline.llm.tables import SCHEMAS
from sightline.llm.vocabularies import vocabulary_path
from sightline.session import create_local_df
from tests.support import sql

SYLLABLES = "an ber co de el fi go hu in jo ka lu me no or pa qui re so tu".split()
CONFLICTING_COLUMN_NAMES = """copy Score predicted length start ids root fingerprint group identity dropped_lines shuffle_key
    _identity _source _spread _quantiles _verdict _numbers _parts _salt _key_hash a.b c`d""".split()


def prose(seed: int, words: int = 60) -> str:
    """Generate one line of synthetic words grouped into sentences."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3))) for _ in range(words)
    )
    return " ".join(word + "." * (i % 12 == 11) for i, word in enumerate(random_words))


# Each row is (id, text, language, source).
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, " \t\n\r\x0b\x0c", "en", ""),
    (4, "one", None, "web"),
    (5, "Ünïcödé 日本語のテキスト 🙂🙂 x  y <|endoftext|>  z\x00", "ja", "books"),
    (6, "\n".join(prose(seed, 300) for seed in range(100, 200)), "en", "books"),
    (7, "x" * 20_000, "en", "web"),
    *[(8, prose(1), "en", "web")] * 3,
    (8, prose(2), "en", None),
    (None, prose(3), "en", "web"),
    (-(2**63), prose(1), "en", "web"),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame with up to three partitions. Language and source are optional in each row."""
    padded_rows = [
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return create_local_df(spark, padded_rows, SCHEMAS["documents"]).coalesce(3)


def sample_texts(data_dir: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in sql(data_dir, "FROM documents ORDER BY doc_id").to_pylist()
    }


@cache
def tokenizer(name: str = TRAINING_VOCABULARY) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(name))


@cache
def ids_with_end(text: str | None) -> list[int]:
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, 0]


def checksum(token_ids: Sequence[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))
