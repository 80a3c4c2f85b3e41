"""Builders for small test corpora. All text built here is synthetic."""

import random
from itertools import product

import pyarrow as pa
from tokenizers import Tokenizer

from ledgertide.llm.queries import get_tokenizer_path

WORDS = list(
    map("".join, product("ba de fi go ku la mé ni por sü tan".split(), repeat=3))
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two\twords",
    "\U0001f600 no break   ÉCOLE İstanbul \x1c \x00 end\n",
    "你好,世界。",
]


def generate_text(num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choices(WORDS, k=num_words))


def make_documents_df(spark, rows, num_partitions: int = 3):
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    table = pa.table(
        {
            "doc_id": pa.array([row[0] for row in rows], pa.int64()),
            "text": pa.array([row[1] for row in rows], pa.string()),
            "lang": pa.array([None] * len(rows), pa.string()),
            "source": pa.array(
                [row[2] if row[2:] else None for row in rows], pa.string()
            ),
            "n_chars": pa.array(
                [len(row[1]) if row[1] else None for row in rows], pa.int64()
            ),
        }
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def make_documents_from_texts(spark, texts):
    return make_documents_df(spark, list(enumerate(texts)))


def save(data_dir, **tables) -> str:
    """Write each DataFrame as a Parquet table under `data_dir`."""
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def collect_by_id(df) -> dict:
    rows = df.collect()
    assert len(rows) == len({row[0] for row in rows})
    return {row[0]: row for row in rows}


def load_reference_encoder(name: str):
    """Return an encode function that calls the `tokenizers` library directly."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
