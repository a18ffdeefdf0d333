"""Small synthetic test corpora and pure-Python reference implementations of the operators."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at en es ing tion".split(),
    "bb": "sch ein ung ich keit ver ge ä ö ü ß pf tz au".split(),
    "cc": "ка ло ми ну ра ст ви же до пре".split(),
}

# Names that the operators use for output or temporary columns.
CONFLICTING_COLUMNS = [
    "id_hash",
    "_id_hash0",
    "_text_hash0",
    "count",
    "node",
    "block",
    "label",
    "Score",
    "odd.name",
]


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate random words from the given language's syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` rows."""
    padded_rows = ((*row, *(None, "web")[len(row) - 2 :]) for row in rows)
    records = [(*row, None if row[1] is None else len(row[1])) for row in padded_rows]
    return spark.createDataFrame(records, DOCUMENTS_SCHEMA).coalesce(num_partitions)


def edge_case_rows(first_id: int = 9_000) -> list[tuple]:
    """Return rows with nulls, empty and very long texts, a duplicate row and a duplicate id."""
    duplicate_row = (first_id + 4, generate_text(-1, 120))
    return [
        (first_id, None, None, None),
        (first_id + 1, ""),
        (first_id + 2, " \t\n"),
        (first_id + 3, generate_text(90_001, 60_000)),
        duplicate_row,
        duplicate_row,
        (first_id + 5, generate_text(90_002, 90)),
        (first_id + 5, generate_text(90_003, 90)),
        (None, generate_text(90_004, 90)),
        (first_id + 6, "\0😀 e\N{COMBINING ACUTE ACCENT} 漢字 İ" * 3),
        (first_id + 7, "z" * 70_000),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names may collide with an operator's output or temporary columns."""
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def assert_columns_preserved(rows: Sequence, replaced: Sequence[str] = ()) -> None:
    """Assert that the conflicting columns are unchanged, except those listed in ``replaced``."""
    assert rows
    assert all(
        row[name] == "mine"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name.lower() not in replaced
    )


def reference_component_ids(ids: Sequence, edges: Iterable[tuple[int, int]]) -> list:
    """Return the lowest non-null id in each row's connected component, or None if there is none."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]


def reference_shingles(text: str | None) -> set[tuple]:
    """Return the distinct five-word shingles of a text."""
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_near_duplicates(rows: Sequence[Sequence]) -> Counter:
    """Compute each row's (id, shingle count, component id) by brute-force pairwise comparison."""
    ids = [row[0] for row in rows]
    shingle_sets = [reference_shingles(row[1]) for row in rows]

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= 75 * (len(left) + len(right) - overlap)

    edges = (
        pair
        for pair in combinations(range(len(rows)), 2)
        if is_similar(shingle_sets[pair[0]], shingle_sets[pair[1]])
    )
    return Counter(
        zip(
            ids,
            map(len, shingle_sets),
            reference_component_ids(ids, edges),
            strict=True,
        )
    )
