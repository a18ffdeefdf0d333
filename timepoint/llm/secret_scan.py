"""Secret detection and redaction that distinguishes live credentials from widely copied examples.

Candidates are matched by regex, then classified by how many repositories and owners contain the same
value: a tutorial key appears under many owners, while a leaked key appears under few, however often they
copy it. Only built-in Spark functions are used, and the extracted values are never shuffled or stored.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_max,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from timepoint.llm.rows import (
    ROW_KEY,
    join_on_row_key,
    between,
    apply_to_text_bytes,
    row_key,
    unique_column_names,
    text_or_empty,
)
from timepoint.workspace import materialize, release


@dataclass(frozen=True)
class Pattern:
    """A detection rule: ``regex`` must capture a value of at least ``min_length`` characters in ``group``."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


PATTERNS = (
    Pattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Pattern("access", "AKIA[A-Z0-9]{16,}"),
    Pattern("hex", "[0-9a-f]{24,}"),
)

EXAMPLE = "example"
PLACEHOLDER = "placeholder"
LIVE = "live"

# Matches values that contain a placeholder keyword or consist of one repeated character.
_PLACEHOLDER_VALUE = r"(?i)example|placeholder|change_?me|redacted|^your[_-]|^(.)\1*+$"


@dataclass(frozen=True)
class OwnershipConfig:
    """Owner and repository column names, and the thresholds for classifying a value as an example.

    Without a repository column, each of an owner's distinct texts counts as one repository. Null owners
    count as a single owner, and likewise for repositories.
    """

    owner: str = "source"
    repository: str | None = None
    min_owners: int = 3
    min_repositories: int = 5


def scan_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Add a ``secrets`` array of all candidates in the text, sorted by start offset, then ``PATTERNS`` order.

    Each entry has a ``kind``, a ``start`` and exclusive ``end`` in code points, counts of the
    ``repositories`` and ``owners`` containing its value, and a ``verdict``: ``example`` if widely copied,
    ``placeholder`` if it matches the placeholder regex, otherwise ``live``. Matches of the same kind never
    overlap, but different kinds may. Spans cover the full match, so an assignment's span starts at its
    keyword. Null texts and texts without candidates get an empty array.
    """
    fields = ("kind", "start", "end", "repositories", "owners", "verdict")
    candidates = sort_array(
        collect_list(struct("start", "pattern", struct(*fields).alias("secret")))
    )
    secrets = (
        _classify_candidates(docs, ownership)
        .groupBy(ROW_KEY)
        .agg(candidates["secret"].alias("secrets"))
    )
    return join_on_row_key(docs, secrets).withColumn(
        "secrets", coalesce("secrets", array())
    )


def redact_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    mask: str = "<SECRET>",
) -> DataFrame:
    """Replace live credentials in ``text`` with ``mask``, using a single mask for overlapping matches.

    For assignments, only the value is masked. Examples, placeholders and texts without live credentials
    (including null texts) are left unchanged.
    """
    (spans_name,) = unique_column_names(docs, "live")
    window_spec = Window.partitionBy(ROW_KEY).orderBy("byte_start", "pattern")
    prev_max_end = F.max("byte_end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    live_secrets = (
        _classify_candidates(docs, ownership)
        .filter(col("verdict") == LIVE)
        .withColumn("covered", zeroifnull(prev_max_end))
        .groupBy(ROW_KEY)
        .agg(
            sort_array(collect_list(struct("byte_start", "byte_end", "covered"))).alias(
                spans_name
            )
        )
    )
    spans = col(spans_name)
    leading_spans = F.filter(spans, lambda span: span["covered"] <= span["byte_start"])

    def apply_mask(data: Column) -> Column:
        gaps = transform(
            leading_spans,
            lambda span: between(data, span["covered"], span["byte_start"]),
        )
        tail = between(data, array_max(spans["byte_end"]), length(data))
        return array_join(array_append(gaps, tail).cast("array<string>"), mask)

    redacted_text = when(spans.isNull(), col("text")).otherwise(
        apply_to_text_bytes(apply_mask)
    )
    return (
        join_on_row_key(docs, live_secrets)
        .withColumn("text", redacted_text)
        .drop(spans_name)
    )


def _classify_candidates(docs: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """Return each distinct row's candidates with their verdicts and corpus-wide owner and repository counts."""
    matches = materialize(_find_matches(docs, ownership))
    # Aggregate in stages to limit skew: even the most frequent value reduces to one row per owner.
    value_counts = materialize(
        matches.filter("accepted")
        .select("value_hash", "owner", "repository")
        .distinct()
        .groupBy("value_hash", "owner")
        .count()
        .groupBy("value_hash")
        .agg(F.sum("count").alias("repositories"), count("*").alias("owners"))
    )
    is_example = (col("owners") >= ownership.min_owners) & (
        col("repositories") >= ownership.min_repositories
    )
    verdict = (
        when(is_example, EXAMPLE).when(col("stands_in"), PLACEHOLDER).otherwise(LIVE)
    )
    classified = materialize(
        _with_offsets(matches)
        .join(value_counts, "value_hash")
        .withColumn("verdict", verdict)
    )
    release(matches, value_counts)
    return classified


def _find_matches(docs: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """Return all matches, even those below ``min_length``, with the distance between consecutive match ends."""
    ownership_columns = [
        xxhash64(ownership.owner).alias("owner"),
        xxhash64(ownership.repository or "text").alias("repository"),
    ]
    scans = [
        struct(
            lit(i).alias("pattern"),
            regexp_extract_all("text", lit(pattern.regex), 0).alias("found"),
        )
        for i, pattern in enumerate(PATTERNS)
    ]

    def select_by_pattern(exprs: list[Column]) -> Column:
        return coalesce(
            *(when(col("pattern") == i, expr) for i, expr in enumerate(exprs))
        )

    gap_and_match = concat("gaps", "found")
    return (
        docs.select(*row_key(), *ownership_columns, text_or_empty().alias("text"))
        .select(
            "*", inline(F.filter(array(*scans), lambda scan: size(scan["found"]) > 0))
        )
        .withColumn(
            "gaps",
            select_by_pattern([split("text", pattern.regex) for pattern in PATTERNS]),
        )
        .select(
            *ROW_KEY,
            "owner",
            "repository",
            "pattern",
            posexplode(arrays_zip("gaps", "found")),
        )
        .select("*", "col.*")
        .filter("found IS NOT NULL")
        .withColumn(
            "value",
            select_by_pattern(
                [regexp_extract("found", p.regex, p.group) for p in PATTERNS]
            ),
        )
        .select(
            *ROW_KEY,
            "owner",
            "repository",
            "pattern",
            col("pos").alias("ordinal"),
            length(gap_and_match).alias("advance"),
            octet_length(gap_and_match).alias("byte_advance"),
            length("found").alias("length"),
            length("value").alias("value_length"),
            unhex(sha2("value", 256)).alias("value_hash"),
            (
                length("value")
                >= select_by_pattern([lit(p.min_length) for p in PATTERNS])
            ).alias("accepted"),
            col("value").rlike(_PLACEHOLDER_VALUE).alias("stands_in"),
        )
    )


def _with_offsets(matches: DataFrame) -> DataFrame:
    """Add match offsets in code points and value offsets in bytes, using running sums of the distances.

    Assumes that every pattern's value is ASCII and ends at the end of its match.
    """
    window_spec = Window.partitionBy(*ROW_KEY, "pattern").orderBy("ordinal")
    end, byte_end = (
        F.sum(name).over(window_spec).cast("int")
        for name in ("advance", "byte_advance")
    )
    return (
        matches.drop("owner", "repository")
        .distinct()
        .withColumns({"end": end, "byte_end": byte_end})
        .filter("accepted")
        .withColumns(
            {
                "start": F.expr("end - length"),
                "byte_start": F.expr("byte_end - value_length"),
            }
        )
        .withColumn("kind", lit([pattern.kind for pattern in PATTERNS])[col("pattern")])
    )
