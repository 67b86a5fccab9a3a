"""Test corpus helpers. All texts are synthetic, including the low-quality and toxic examples."""

import random

import pyarrow.parquet as pq

SYLLABLES = "ka lo mi ren tus va el or qui dé ßa ño shi pra um".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "  Two  WORDS\n",
    "a\x00b \x1c\x85\xa0 ​᠎  c",
    "İstanbul ΟΔΟΣ Σ K é é ́x ǅ ﬁ ß 12½ ٣",
    "日本語のテキスト。 😀👍🏽 \U000e0001 \U0010ffff",
    "it's I'M we'LL ''s <|endoftext|>x<|startoftext|><|ENDOFTEXT|> </w>",
    "same " * 80,
]


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences of random synthetic words, with a few sentences per line."""
    rng, parts = random.Random(seed), []
    for position in range(1, n_words + 1):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        is_sentence_end = position == n_words or rng.random() < 0.1
        parts.append(
            word + (rng.choice([". ", ". ", ".\n"]) if is_sentence_end else " ")
        )
    return "".join(parts).rstrip()


def with_ids(texts) -> list[tuple]:
    return list(enumerate(texts))


def make_edge_case_rows(long_text_words: int = 60_000) -> list[tuple]:
    """Build rows with edge-case texts, a very long text, a duplicate, a shared ID and null IDs."""
    duplicate_row = (100, generate_prose(100, 70))
    return with_ids([*EDGE_CASE_TEXTS, generate_prose(99, long_text_words)]) + [
        *(duplicate_row, duplicate_row),
        *((101, generate_prose(101, 60)), (101, generate_prose(102, 60))),
        *(
            (None, generate_prose(103, 60)),
            (None, generate_prose(104, 60)),
            (None, None),
        ),
    ]


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]
